"""Bitmaps of hashes that every task can hold."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_filter(df: DataFrame, column: str, bits: int) -> Broadcast:
    """A bitmap of ``bits`` bits in which every (64-bit) hash of ``column`` has set one, for :func:`passes`.

    Its size is fixed.  Hashes that share a bit with another only let more rows
    pass, so what follows has to be exact on its own.
    """
    row_bits = 1 << 15  # of one bitmap_construct_agg row
    bit = F.pmod(F.col(column), F.lit(bits))
    rows = df.select(bit.alias("bit")).groupBy((F.col("bit") / row_bits).cast("int").alias("slot")).agg(
        F.bitmap_construct_agg(F.col("bit") % row_bits).alias("bits")).collect()
    out = np.zeros(bits // 8, np.uint8)
    for slot, part in rows:
        out[slot * row_bits // 8:][:len(part)] = np.frombuffer(part, np.uint8)
    return df.sparkSession.sparkContext.broadcast(out)


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set; ``hashes`` are signed 64-bit numbers."""
    bit = hashes.astype(np.int64) % np.int64(len(bitmap) * 8)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
