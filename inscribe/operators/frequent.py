"""Heavy hitters in one pass: mergeable Misra-Gries summaries.

Each partition counts its keys and keeps at most ``k`` counters (subtracting
the (k+1)-th largest count from all, Misra & Gries 1982); the summaries are
merged by summing counters per key and subtracting the (k+1)-th largest sum
(Agarwal et al., "Mergeable summaries", 2012).  Every estimate undercounts by
at most N/(k+1), so with ``k = ceil(1/error)`` a key with at least a
``support`` share is always reported.  Only ``k`` counters per partition
cross the shuffle.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _summarise(k: int):
    """Per-partition Misra-Gries summary; self-contained so workers need only pandas."""

    def run(batches):
        def reduce(counts):
            if len(counts) <= k:
                return counts
            cut = sorted(counts.values(), reverse=True)[k]
            return {key: c - cut for key, c in counts.items() if c > cut}

        counts: dict = {}
        n = 0
        for pdf in batches:
            n += int(len(pdf))
            for key, c in pdf["key"].value_counts(dropna=False).items():
                if key is not None and isinstance(key, float) and key != key:
                    key = None
                counts[key] = counts.get(key, 0) + int(c)
            if len(counts) > 4 * k:
                counts = reduce(counts)
        counts = reduce(counts)
        yield pd.DataFrame({"key": pd.Series([None] + list(counts.keys()), dtype=object),
                            "count": [0] + list(counts.values()),
                            "rows": [n] + [0] * len(counts)})

    return run


def frequent_items(df: DataFrame, key: str, support: float, error: float) -> DataFrame:
    """Keys whose share of rows is at least ``support``, with counts within ``error/2`` x N.

    Reports every key with a share >= ``support`` and none with a share at or
    below ``support - error/2``.  The per-partition summaries (at most ``k``
    rows each) are checkpointed once, so the input is read a single time.
    """
    k = int(math.ceil(2.0 / error))
    schema = T.StructType([
        T.StructField("key", df.schema[key].dataType, True),
        T.StructField("count", T.LongType(), False),
        T.StructField("rows", T.LongType(), False),
    ])
    partial = df.select(F.col(key).alias("key")).mapInPandas(_summarise(k), schema).checkpoint(eager=True)
    total = partial.agg(F.sum("rows")).scalar()
    slack = total / F.lit(k + 1)
    merged = partial.groupBy("key").agg(F.sum("count").alias("count"))
    return (
        merged.filter((F.col("count") > 0) & (F.col("count") >= total * F.lit(support) - slack))
        .select(F.col("key").alias(key), F.round(F.col("count") + slack / 2).cast("bigint").alias("count_estimate"))
    )
