"""Session-level helpers: where jobs write, and what Python workers import."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WORK_DIR_CONF = "spark.loanrisk.workDir"


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs and lineage cuts.

    ``spark.loanrisk.workDir`` if set, else the cluster's ``spark.checkpoint.dir``,
    else a folder in the session's warehouse, which all executors share.
    """
    shared = (spark.conf.get(WORK_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
              or spark.conf.get("spark.checkpoint.dir", None))
    return (shared or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/loanrisk-work").rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work dir for one run's output."""
    return f"{work_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        ck = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(ck or f"{work_dir(spark)}/checkpoints")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Operators that run NumPy inside tasks (``mapInArrow``, ``applyInPandas``)
    call this first; it zips the package once per Spark application and adds
    it with ``addPyFile``, as ``--py-files`` would.  Installed packages need
    nothing shipped.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    if "site-packages" in pkg_dir:
        _SHIPPED.add(app)
        return
    zpath = os.path.join(tempfile.mkdtemp(prefix="loanrisk-pkg-"), "loanrisk.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, root))
    sc.addPyFile(zpath)
    _SHIPPED.add(app)


def materialize(df: DataFrame, name: str = "stored") -> DataFrame:
    """Write ``df`` once as Parquet to a new folder under the shared work
    folder and read it back.

    Used where one loan-level table feeds several branches of a job: the
    branches read the stored copy instead of recomputing the panel fold,
    and the lineage is cut, so a lost executor costs a re-read, not a
    recomputation from raw data.  A Parquet write computes the plan once
    (an eager ``checkpoint()`` of an uncached plan computes it twice: once
    to count, once to write) and later reads prune columns.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def read_stored(spark: SparkSession, path: str, columns: str | StructType) -> DataFrame:
    """A table that a job has written; without rows, it may have no files or no folder yet."""
    none = spark.createDataFrame([], columns)
    if not path_exists(spark, path):
        return none
    return spark.read.schema(columns).parquet(path).select(none.columns)  # Spark puts partition columns last


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder (any Hadoop file system)."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a pattern (any Hadoop file system)."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return [f.getPath().toString() for f in found or []]
