"""Exact duplicates by progressive refinement: length, then a prefix hash, then the full content.

Every row is first described by the length of its normalised text and a hash
of its first characters.  Rows whose length or prefix no other row shares are
unique and their content is never hashed or moved.  The surviving groups are
marked in a bitmap of fixed size, so the second scan knows which rows to hash
in full without shuffling any text; a bit that two groups share only costs a
needless hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inscribe.llm.texts import SPACES
from inscribe.operators.relational import keep_first

BITMAP_BITS = 1 << 15  # of each row that bitmap_construct_agg makes
BITMAPS = 256


def normalised(text: str = "text") -> Column:
    """The text with each run of white space replaced by one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACES, " ")


def _described(docs: DataFrame, text: str) -> DataFrame:
    return (docs.withColumn("_content", normalised(text))
            .withColumn("_length", F.length("_content"))
            .withColumn("_prefix", F.xxhash64(F.substring("_content", 1, 128))))


def _bit() -> Column:
    return F.pmod(F.xxhash64("_length", "_prefix"), F.lit(BITMAPS * BITMAP_BITS))


def surviving_groups(described: DataFrame) -> DataFrame:
    """``(_slot, _bits)``: a bitmap of the (length, prefix) groups with more than one row, at most 1 MB in all."""
    rows = described.groupBy("_length", "_prefix").agg(F.count("*").alias("n"))
    lengths = rows.groupBy("_length").agg(F.sum("n").alias("same_length")).filter("same_length > 1")
    groups = rows.filter("n > 1").join(lengths, "_length", "left_semi")
    return groups.select(_bit().alias("bit")).groupBy((F.col("bit") / BITMAP_BITS).cast("int").alias("_slot")).agg(
        F.bitmap_construct_agg(F.col("bit") % BITMAP_BITS).alias("_bits"))


def with_survivors(docs: DataFrame, text: str) -> DataFrame:
    """The rows with ``_content`` and the flag ``_shared``: false where length and prefix prove the text unique."""
    described = _described(docs, text)
    groups = surviving_groups(described.select("_length", "_prefix"))
    bit = _bit() % BITMAP_BITS
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        described.withColumn("_slot", (_bit() / BITMAP_BITS).cast("int"))
        .join(F.broadcast(groups), "_slot", "left")  # at most BITMAPS rows of 4 KB
        .withColumn("_shared", F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)))
        .drop("_slot", "_bits", "_length", "_prefix")
    )


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", digest_all: bool = False) -> DataFrame:
    """One row per input row: ``key, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the smallest key stays; NULL keys come last,
    and of rows that repeat the same key one stays.  NULL and empty texts are
    equal.  ``text_sha256`` is NULL for rows that length or prefix already
    proved unique, unless ``digest_all`` asks for every row's digest.
    An empty table gives an empty result.  Other columns are ignored.
    """
    seen = with_survivors(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), "_text")
    digest = F.sha2("_content", 256)
    rows = seen.select(
        "_key", "_shared", (digest if digest_all else F.when(F.col("_shared"), digest)).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint(eager=True)
    first = F.min(F.struct(F.col("_key").isNull().alias("none"), F.col("_key").alias("id"), F.col("row").alias("row")))
    groups = rows.filter("_shared").groupBy("digest").agg(first.alias("first"), F.count("*").alias("size"))
    shared = rows.filter("_shared").join(groups, "digest").select(
        F.col("_key").alias(key), F.col("first.id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"), F.col("digest").alias("text_sha256"))
    alone = rows.filter("NOT _shared").select(
        F.col("_key").alias(key), F.col("_key").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"))
    return alone.unionByName(shared)


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without those whose text an earlier key already has.

    Rows that are unique by length or prefix pass where they are; only the
    surviving groups move, after each task has reduced its own copies.  The
    same ties and NULL rules hold as for :func:`duplicate_groups`.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                         F.col(text).alias("_text"), F.col(key).alias("_key"))
    seen = with_survivors(packed, "_text")
    moved = seen.filter("_shared").select("_row", "_key", F.sha2("_content", 256).alias("_digest"))
    first = keep_first(moved, ["_digest"], [F.col("_key").asc_nulls_last()])
    return seen.filter("NOT _shared").select("_row.*").unionByName(first.select("_row.*"))


def exact_duplicates_report(spark, tables: str) -> DataFrame:
    """Duplicate groups of the ``documents`` table, with the digest of every normalised text."""
    return duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"), digest_all=True)
