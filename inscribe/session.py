"""Session helpers: the shared folder for written tables and run-scoped folders.

Tables that a job writes and reads back (bronze/silver/gold layers, stream
checkpoints, CSV and JDBC round trips) live under the folder that the cluster
names in ``spark.checkpoint.dir``: it is reachable by every executor, unlike a
machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder of this session; a local session without one gets a temporary folder."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local["):  # one machine: its own folder is shared
        root = tempfile.mkdtemp(prefix="inscribe-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: give the session a folder that every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root; never reused."""
    return f"{shared_root(spark)}/inscribe/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def table_complete(spark: SparkSession, path: str) -> bool:
    """A Parquet/CSV table folder is complete once Spark's job commit wrote ``_SUCCESS``."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself has made during this run."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
