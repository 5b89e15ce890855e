"""Grouped reports over joined tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def department_report(employees: DataFrame, departments: DataFrame, min_age: int = 20) -> DataFrame:
    """Salary statistics per department and gender for employees older than ``min_age``.

    ``employees`` has ``name, age, dep_id, gender, salary``; ``departments`` has ``id, name``.
    The age filter runs before the join; the department table is small and joined by key.
    """
    e = employees.where(F.col("age") > min_age)
    d = departments.select(F.col("id").alias("dep_id"), F.col("name").alias("department"))
    joined = e.join(d, "dep_id")
    return joined.groupBy("department", "gender").agg(
        F.avg("salary").alias("avg_salary"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
        F.sum("salary").alias("sum_salary"),
        F.count(F.lit(1)).alias("employees"),
        F.count_distinct("department").alias("departments"),
    )
