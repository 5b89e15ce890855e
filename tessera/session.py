"""Session helpers: building a session, locating tables and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tessera") -> SparkSession:
    """A session configured the way the jobs expect: UTC, ANSI, adaptive execution on."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    The cluster names it in ``spark.checkpoint.dir``.  A local session without that setting gets a
    fresh temporary folder, once per Spark application, registered as the checkpoint folder.  On a
    cluster a missing setting is an error, since executors cannot see the driver's folders.
    """
    sc = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or _LOCAL_ROOTS.get(sc.applicationId)
        or sc.getCheckpointDir()
    )
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="tessera-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path no earlier run has used, under the shared work folder."""
    return f"{work_root(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def session_tag(text: str) -> str:
    """A short stable tag for a path, used to keep per-input tables apart."""
    import hashlib

    return hashlib.md5(text.encode("utf-8")).hexdigest()[:10]
