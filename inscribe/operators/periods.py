"""Periods of days: merging those that overlap or touch, and matching dates with them.

Periods are first reduced to one per key and start day, so the windows below see
at most one row per calendar day of a key, however many rows a key has.  A key's
merged periods then fit in one row, which a join with its dates can broadcast or
split freely.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEVER = _dt.date(9999, 12, 31)  # end of a period without an end


def merged_periods(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """``(key, start, end)`` of the stretches of days that any of a key's periods covers, both days included.

    A NULL end never ends; a period whose end lies before its start covers nothing.
    """
    days = df.select(key, F.col(start).alias("start"), F.coalesce(F.col(end), F.lit(NEVER)).alias("end")).filter(
        F.col("end") >= F.col("start")).groupBy(key, "start").agg(F.max("end").alias("end"))
    in_order = Window.partitionBy(key).orderBy("start")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.datediff("start", reached) > 1, F.lit(True)).cast("int")
    return (
        days.withColumn("_begins", begins).withColumn("_stretch", F.sum("_begins").over(in_order))
        .groupBy(key, "_stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_stretch")
    )


def period_lists(df: DataFrame, key: str, start: str, end: str, out: str = "periods") -> DataFrame:
    """One row per key with its merged periods as an array of ``(start, end)`` in order."""
    return merged_periods(df, key, start, end).groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias(out))


def days_to_nearest(day: Column, periods: Column) -> Column:
    """Days between ``day`` and the nearest day of ``periods``; 0 inside one, NULL without periods."""
    return F.array_min(F.transform(periods, lambda p: F.greatest(
        F.datediff(p["start"], day), F.datediff(day, p["end"]), F.lit(0))))


def days_by_year(periods: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """One row per period and calendar year with ``year``, ``days`` in that year, and ``year_days`` that the year has."""
    rows = periods.withColumn("year", F.explode(F.sequence(F.year(start), F.year(end))))
    first, last = F.make_date("year", F.lit(1), F.lit(1)), F.make_date("year", F.lit(12), F.lit(31))
    return rows.withColumns({
        "days": F.datediff(F.least(F.col(end), last), F.greatest(F.col(start), first)) + 1,
        "year_days": F.datediff(last, first) + 1,
    }).drop(start, end)
