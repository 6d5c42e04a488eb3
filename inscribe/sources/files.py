"""File sinks and sources: Parquet tables, CSV exports and partitioned folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that round-trip any text: quotes doubled (RFC 4180), outer
# white space kept, NULL written as nothing and '' as "", line breaks inside
# quoted values, microsecond timestamps with their offset (Spark writes '' as "").
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}


def write_overwrite(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` (schema included) with Spark's commit protocol."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Export ``df`` as CSV files with a header line, replacing previous content."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# Read-side stand-in for a quoted empty field, so that '' and NULL stay distinct.
_EMPTY = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header: the given schema wins; without one, column types are inferred.

    The reader turns a quoted empty field into the stand-in text and an
    unquoted empty field into NULL; the stand-in then becomes '' again.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("emptyValue", _EMPTY)
    df = reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", "true").csv(path)
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])
