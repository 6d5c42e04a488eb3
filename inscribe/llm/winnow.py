"""Winnowed document fingerprints as column expressions.

A text becomes hashes of every run of ``GRAM`` words; of each ``WINDOW``
neighbouring hashes the smallest is kept, the rightmost one on a tie, with its
position.  Two texts that share ``GRAM + WINDOW - 1`` words in a row therefore
share a kept hash.  The window minimum takes log2(WINDOW) passes over the
array: each pass doubles the width that an element covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 5
WINDOW = 8  # a power of two
_PLACE_BITS = 30
_PLACE = (1 << _PLACE_BITS) - 1
#: White space, or the point before a character of a script written without spaces.
_BREAK = r"[\x20\x09-\x0D]+|(?=[぀-ヿ㐀-䶿一-鿿฀-๿])"


def with_fingerprint(df: DataFrame, text: str, into: str) -> DataFrame:
    """``df`` with ``into``: an array of ``(hash, position)`` structs in text order.

    Positions count words from 0.  A text with fewer words than ``GRAM`` has one
    hash of all of them; NULL and empty texts have that of no word at all, so
    equal texts always have equal fingerprints.  Other columns stay; the names
    ``_words``, ``_grams`` and ``_least`` are used on the way.
    """
    words, grams, least = F.col("_words"), F.col("_grams"), F.col("_least")
    df = df.withColumn("_words", F.filter(F.split(F.coalesce(F.col(text), F.lit("")), _BREAK), lambda w: w != ""))
    df = df.withColumn("_grams", F.transform(
        F.slice(F.concat(words, F.array(F.lit(""))), F.lit(1), F.greatest(F.size(words) - (GRAM - 1), F.lit(1))),
        lambda w, i: F.xxhash64(w, *[F.get(words, i + n) for n in range(1, GRAM)])))
    # The upper bits order by hash; the lower ones grow to the left, so that a tie goes to the right.
    df = df.withColumn("_least", F.transform(grams, lambda h, i: F.shiftleft(
        F.shiftrightunsigned(h, _PLACE_BITS + 1), _PLACE_BITS).bitwiseOR(F.lit(_PLACE) - i)))
    width = 1
    while width < WINDOW:
        df = df.withColumn("_least", _least_of_pairs(least, width))
        width *= 2
    kept = F.array_distinct(F.slice(least, F.lit(1), F.greatest(F.size(least) - (WINDOW - 1), F.lit(1))))
    place = lambda x: (F.lit(_PLACE) - x.bitwiseAND(F.lit(_PLACE))).cast("int")
    df = df.withColumn("_least", kept)
    return df.withColumn(into, F.transform(least, lambda x: F.struct(
        F.get(grams, place(x)).alias("hash"), place(x).alias("position")))).drop("_words", "_grams", "_least")


def _least_of_pairs(values: Column, apart: int) -> Column:
    return F.transform(values, lambda x, i: F.least(x, F.get(values, i + apart)))


def likeness(a: str, b: str) -> Column:
    """Shared hashes over all hashes of two fingerprints: 0 to 1."""
    x, y = (F.array_distinct(F.col(f"{c}.hash")) for c in (a, b))
    shared = F.size(F.array_intersect(x, y))
    return shared / (F.size(x) + F.size(y) - shared)


def as_text(fingerprint: str) -> Column:
    """The fingerprint as ``hash@position`` entries, hashes in hexadecimal."""
    return F.array_join(F.transform(F.col(fingerprint), lambda f: F.concat(
        F.lower(F.hex(f["hash"])), F.lit("@"), f["position"].cast("string"))), " ")
