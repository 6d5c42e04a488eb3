"""Reading the raw feeds and giving them a layout.

``read_feed`` reads a feed file with its declared schema (no inference), so
the Parquet scan prunes columns and receives pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inscribe import schemas
from inscribe.functions.json import parse_json_fields
from inscribe.functions.parse import conform_date, conform_int, conform_long, conform_timestamp_ntz


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """A raw feed with its declared file schema."""
    return spark.read.schema(schemas.feed_schema(feed)).parquet(feed_path(root, feed))


def to_bronze(df: DataFrame, feed: str) -> DataFrame:
    """Bronze layout of a raw feed: business columns as text, NULL kept, bytes unchanged."""
    out = schemas.bronze_schema(feed)
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in out.fields if f.name != "received_at"],
        F.col("received_at").cast("timestamp").alias("received_at"),
    )


def read_bronze_of(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """A raw feed in bronze layout, keeping the arrival stamp it carried."""
    return to_bronze(read_feed(spark, root, feed), feed)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A written table read with its declared schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


_CONVERTERS = {
    T.IntegerType(): conform_int,
    T.LongType(): conform_long,
    T.DateType(): conform_date,
    T.TimestampNTZType(): conform_timestamp_ntz,
}


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give a text table its declared columns, order and types.

    Text columns pass unchanged; typed columns convert after stripping outer
    spaces, and values that do not convert become NULL.  Columns outside the
    layout are dropped; declared columns missing from ``df`` come out NULL.
    """
    cols = []
    for f in schema.fields:
        if f.name not in df.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            convert = _CONVERTERS.get(f.dataType)
            if convert is None:
                cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
            else:
                cols.append(convert(F.col(f.name).cast("string")).alias(f.name))
    return df.select(*cols)


def flatten_json(df: DataFrame, fields: list[str], data_col: str = "data", keep: list[str] | None = None) -> DataFrame:
    """Turn a JSON document column into one text column per top-level field.

    ``valid_document`` flags documents that are one complete JSON object;
    invalid ones keep their row with every field NULL.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != data_col]
    head = [c for c in keep if c != "received_at"]
    tail = ["received_at"] if "received_at" in keep else []
    flat = parse_json_fields(df, fields, data_col, keep=head + tail)
    return flat.select(*head, *fields, "valid_document", *tail)
