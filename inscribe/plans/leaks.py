"""Proof that no clear identity number reaches a silver or gold text column.

Clear numbers are every Aadhaar and licence value of the three customer feeds
with spaces removed, at least 8 digits long.  A value leaks a number if the
number occurs anywhere inside it: each maximal digit run of 8 or more digits
in a checked value is cut into all its substrings of the clear numbers'
lengths, and those are equi-joined with the clear numbers.  This is an exact
substring search that shuffles by number, with no pairing of every value
against every number.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inscribe.plans.reports import identity_numbers


def clear_numbers(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct clear identity numbers (spaces removed, only digits, at least 8)."""
    nums = identity_numbers(feeds)
    vals = nums.select(F.explode(F.array("aadhaar", "dl")).alias("v"))
    digits = F.regexp_replace("v", " ", "")
    return vals.select(digits.alias("number")).filter(F.col("number").rlike(r"^[0-9]{8,}$")).distinct()


def _text_values(table: str, df: DataFrame) -> DataFrame:
    """Distinct ``(column_name, value)`` of a table's text columns with their row counts.

    Counting per distinct value needs no row identity, so the result is the
    same however often a task is retried.
    """
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]))
    return (
        df.select(pairs.alias("p")).select("p.column_name", "p.value")
        .filter(F.col("value").rlike("[0-9]{8}"))
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("table_name", F.lit(table))
    )


def _windows(run: "F.Column", n: int) -> "F.Column":
    """Every substring of length ``n`` of ``run`` (empty when ``run`` is shorter)."""
    def piece(i):
        return F.substring(run, i, F.lit(n))
    return F.when(F.length(run) >= n, F.transform(F.sequence(F.lit(1), F.length(run) - n + 1), piece)).otherwise(
        F.array().cast("array<string>"))


def clear_identity_leak_check(outputs: Mapping[str, DataFrame], numbers: DataFrame) -> DataFrame:
    """``(table_name, column_name, leaking_rows)`` for every text column containing a clear number."""
    lengths = sorted(r[0] for r in numbers.select(F.length("number")).distinct().collect())
    if not lengths:
        return numbers.sparkSession.createDataFrame([], "table_name string, column_name string, leaking_rows bigint")
    values = None
    for table, df in outputs.items():
        v = _text_values(table, df)
        values = v if values is None else values.unionByName(v)
    runs = values.select("table_name", "column_name", "value", "rows",
                         F.explode(F.regexp_extract_all("value", F.lit("([0-9]{8,})"), 1)).alias("run"))
    pieces = F.flatten(F.array(*[_windows(F.col("run"), n) for n in lengths]))
    candidates = runs.select("table_name", "column_name", "value", "rows", F.explode(pieces).alias("number"))
    hits = candidates.join(numbers, "number", "left_semi").select("table_name", "column_name", "value", "rows").distinct()
    return hits.groupBy("table_name", "column_name").agg(F.sum("rows").cast("bigint").alias("leaking_rows"))
