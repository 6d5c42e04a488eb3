"""Validation filters and data-quality checks; checks return DataFrames."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inscribe.config import as_timestamp


def require_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows where every listed column is non-NULL (an empty string passes)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def require_range(df: DataFrame, rules: Mapping[str, tuple]) -> DataFrame:
    """Keep rows passing every rule; NULL fails.

    A rule is ``(">", x)``, ``(">=", x)`` or ``("between", low, high)`` (inclusive).
    """
    cond = F.lit(True)
    for c, rule in rules.items():
        col = F.col(c)
        op = rule[0]
        if op == ">":
            test = col > F.lit(rule[1])
        elif op == ">=":
            test = col >= F.lit(rule[1])
        elif op == "between":
            test = col.between(F.lit(rule[1]), F.lit(rule[2]))
        else:
            raise ValueError(f"unknown range rule {rule!r}")
        cond = cond & F.coalesce(test, F.lit(False))
    return df.filter(cond)


def since_cutoff(df: DataFrame, col: str, cutoff: "_dt.date | str") -> DataFrame:
    """Keep ``col >= cutoff``; NULL fails."""
    if isinstance(cutoff, str):
        cutoff = _dt.date.fromisoformat(cutoff)
    return df.filter(F.col(col) >= F.lit(cutoff))


def within_last_days(df: DataFrame, col: str, days: int, as_of) -> DataFrame:
    """Keep rows whose date ``col`` is on or after the as-of date minus ``days``."""
    start = as_timestamp(as_of).date() - _dt.timedelta(days=days)
    return df.filter(F.col(col) >= F.lit(start))


def filter_counts(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows before and after a validation predicate, in one aggregate pass."""
    return df.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.coalesce(predicate, F.lit(False))).alias("rows_passed"),
    ).withColumn("rows_rejected", F.col("rows_in") - F.col("rows_passed"))


def null_rate_alert(df: DataFrame, null_flag: Column, threshold: float = 0.05) -> DataFrame:
    """Share of rows where ``null_flag`` holds; fires when strictly above ``threshold``.

    Empty input gives a NULL share and no alert.
    """
    return (
        df.agg(F.count(F.lit(1)).alias("rows_checked"), F.count_if(null_flag).alias("nulls"))
        .withColumn("measured", F.try_divide(F.col("nulls").cast("double"), F.col("rows_checked")))
        .withColumn("threshold", F.lit(float(threshold)))
        .withColumn("fired", F.coalesce(F.col("measured") > F.col("threshold"), F.lit(False)))
    )


def high_count_alert(df: DataFrame, key: str, limit: int = 3) -> DataFrame:
    """Keys with strictly more than ``limit`` rows (partial aggregation before the shuffle)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > limit)


def primary_key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Values of a declared key that are NULL or occur in more than one row.

    ``distinct_rows`` counts distinct full rows among them: 1 means pure
    repeats, more means conflicting versions.
    """
    cols = [F.col(c) for c in df.columns]
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("key_value").isNull() | (F.col("row_count") > 1))
        .select(F.lit(table_name).alias("table_name"), "key_value", "row_count", "distinct_rows")
    )
