"""Projections, joins and ordered deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Bulk rename; names that are not present are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def project(df: DataFrame, columns: Mapping[str, "Column | str"]) -> DataFrame:
    """Select and alias: ``{output name: column or expression}``."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()])


def derive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add, copy or replace columns in one projection."""
    return df.withColumns(dict(columns))


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove helper or clear-text columns."""
    return df.drop(*cols)


def left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left outer equi-join on one shared column name (NULL keys never match)."""
    return left.join(right, key, "left")


def left_join_composite(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left outer equi-join on several shared column names."""
    return left.join(right, keys, "left")


def left_join_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Left outer join on ``left.a == right.b`` pairs, keeping both sides' key columns."""
    cond = None
    for a, b in pairs:
        c = left[a] == right[b]
        cond = c if cond is None else cond & c
    return left.join(right, cond, "left")


def lookup(left: DataFrame, right: DataFrame, key: str, cols: list[str], order: list[Column] | None = None) -> DataFrame:
    """Attach ``cols`` of ``right`` by ``key``; ``right`` is first reduced to one row per key,
    so the join never fans out."""
    side = keep_first(right.select(key, *cols), [key], order or [F.col(c).asc_nulls_last() for c in cols])
    return left.join(side, key, "left")


def latest_first(latest: Iterable[str] = (), ascending: Iterable[str] = ()) -> list[Column]:
    """Sort order: ``latest`` columns descending, then ``ascending`` columns, NULLs last in both."""
    return [F.col(c).desc_nulls_last() for c in latest] + [F.col(c).asc_nulls_last() for c in ascending]


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key (NULL keys form one group): the first row in ``order``.

    Planned as ``row_number() == 1``, which Spark turns into a partial
    per-partition top-1 before the shuffle (WindowGroupLimit), so a hot key is
    reduced map-side instead of arriving whole at one task.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    rn = "__keep_first_rn"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def dedup_by_key(df: DataFrame, keys: list[str], order: list[Column] | None = None) -> DataFrame:
    """One row per key; an arbitrary one without ``order`` (partial aggregation before the shuffle)."""
    if order:
        return keep_first(df, keys, order)
    return df.dropDuplicates(keys)
