"""Global ranking and top-k without funnelling all rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id(): partition index << 33 | row index


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a consecutive ``rank`` from 1.

    ``orderBy().limit(k)`` plans as a per-partition top-k whose survivors are
    merged in one final step, so only ``k`` rows per partition move.
    """
    first = df.orderBy(*order).limit(k)
    return first.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def global_rank(df: DataFrame, order: list[Column], rank: str = "rank") -> DataFrame:
    """Every row with its consecutive position (from 1) in a total ``order``.

    A window without PARTITION BY would move every row to a single task.
    Instead the rows are range-partitioned by the sort, each row takes its
    partition index and position from ``monotonically_increasing_id``, the
    per-partition row counts (one row per partition) give each partition's
    offset, and that small table is broadcast back.  The sorted rows are
    checkpointed to the cluster checkpoint folder so the ids stay stable
    between the two passes.
    """
    sorted_rows = df.sort(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = sorted_rows.withColumns({
        "_pid": F.shiftright(F.col("_mid"), _LOCAL_BITS),
        "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    })
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(rank, (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
        .drop("_mid", "_pid", "_pos", "_offset")
    )
