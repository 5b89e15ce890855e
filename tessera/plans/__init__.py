"""Ready-to-run jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a
DataFrame.  Reference SQL beside a job states the same result for DuckDB over the same tables."""
