"""Lineage columns: record fingerprints, row UUIDs and processing time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from inscribe.config import as_timestamp
from inscribe.functions._col import as_col


def record_hash(cols, sep: str = "||") -> Column:
    """SHA-256 hex of the non-NULL values joined by ``sep`` (dates as yyyy-MM-dd).

    NULLs are skipped, so ``(a, NULL)`` and ``(NULL, a)`` collide: never join or
    deduplicate on this fingerprint.
    """
    return F.sha2(F.concat_ws(sep, *[as_col(c).cast("string") for c in cols]), 256)


def record_uuid() -> Column:
    """Random UUID per row (seeded per task, so a retried task repeats its values)."""
    return F.expr("uuid()")


def audit_timestamp(as_of: "_dt.datetime | str | Column | None" = None) -> Column:
    """Processing time, the same for all rows: ``as_of`` (a time or a Column) or the query's start time."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of.cast("timestamp")
    return F.lit(as_timestamp(as_of)).cast("timestamp")
