"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from inscribe.session import remove_folder, run_folder

_TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later passes read the same rows in the same files, a lost executor costs no
    recomputation, and Spark knows the size, so it broadcasts only small tables.
    The shuffle files of the write are of no further use and go at its end; a job
    of many steps would otherwise keep those of all steps on disk.
    """
    spark = df.sparkSession
    path, before = run_folder(spark, job), spark.conf.get(_TIDY)
    spark.conf.set(_TIDY, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_TIDY, before)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`written` returned, once nothing will read them again."""
    for table in tables:
        remove_folder(table.sparkSession, _FOLDERS.pop(table))
