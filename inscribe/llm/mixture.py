"""Mixing sources to target weights by systematic sampling.

Every document has an expected number of copies.  Within its source these are
summed up in a fixed order, one random offset is added, and a document is
emitted once for each whole number that its stretch of the sum crosses.  The
order runs from large to small documents, so what the mix takes from a source
stays within about one large document of its target.

The running sum needs no task that sees a whole source: a source is cut into
strata by size and hash, each stratum is summed on its own, and the strata's
totals (a bounded number for each source) give the offsets.  Sums are exact
decimals, so a rerun draws the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inscribe.llm.texts import WORD
from inscribe.sources.stored import written

SLICES = 64  # hash slices of one size class of one source
_EXACT = "decimal(20,15)"


def word_count(text: str = "text") -> Column:
    """The number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def _stratum(source: str) -> Column:
    """A source name that is never NULL, for joins."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``(_source, source_size, target)`` from rows of ``(source, size)``.

    Sources in code-point order, NULL last, take ``weights`` in turn and share
    ``share`` times the total size.  No target exceeds ``most`` times its
    source: the excess goes to the others by weight.  In order of the ratio of
    limit to weight, the limited sources come first, and what they leave over
    the remaining weights is the level that the rest share.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    every = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    rows = totals.withColumns({
        "weight": F.get(F.array(*map(F.lit, weights)), turn).cast("double"),
        "limit": most * F.col("source_size"), "total": share * F.sum("source_size").over(every)})
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = rows.withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0)))
                           / F.sum("weight").over(onward))
    shared = F.max(F.when(F.col("limit") > F.col("weight") * F.col("level"), F.col("level"))).over(every)
    return rows.select(_stratum("source").alias("_source"), "source_size", F.least(
        "limit", F.coalesce(F.col("weight") * shared, F.col("limit"))).alias("target"))


def with_copies(docs: DataFrame, expected: str, size: str, source: str = "_source", key: str = "doc_id",
                seed: int = 1) -> DataFrame:
    """``docs`` with ``copies``: how often the mix emits each row, given its ``expected`` copies.

    ``source`` must not be NULL.  Rows that agree in key and size are
    interchangeable.  An empty table gives an empty result.
    """
    strata = [source, "_class", "_slice"]
    rows = docs.withColumns({
        "_share": F.col(expected).cast(_EXACT), "_class": F.floor(F.log2(F.col(size) + 1) * 8),
        "_slice": F.pmod(F.xxhash64(key, size), F.lit(SLICES))})
    upto = Window.partitionBy(*strata).orderBy(F.col(key).asc_nulls_last(), size).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = rows.groupBy(*strata).agg(F.sum("_share").alias("_sum"))
    before = Window.partitionBy(source).orderBy(F.desc("_class"), "_slice").rowsBetween(Window.unboundedPreceding, -1)
    draw = (F.pmod(F.xxhash64(F.lit(seed), source), F.lit(1 << 30)) / (1 << 30)).cast(_EXACT)
    starts = totals.select(*strata, (F.coalesce(F.sum("_sum").over(before), F.lit(0)) + draw).alias("_start"))
    rows = rows.withColumn("_end", F.sum("_share").over(upto)).join(starts, strata)
    end = F.col("_start") + F.col("_end")
    return rows.withColumn("copies", (F.floor(end) - F.floor(end - F.col("_share"))).cast("bigint")).drop(
        "_share", "_class", "_slice", "_start", "_end")


def _planned(docs: DataFrame, source: str) -> DataFrame:
    """Rows with a ``_size`` and the copies that their source's target asks for."""
    sized = docs.withColumn("_source", _stratum(source))
    targets = written(source_targets(sized.select(F.col(source).alias("source"), F.col("_size").alias("size"))),
                      "mixture_targets")
    return sized.join(targets, "_source").withColumn(
        "_expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, each repeated or left out so that the sources meet their targets.

    NULL sources form one source.  Texts without words take part in no target
    and are left out or repeated like the rest of their source.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                         F.col(key).alias("_key"), F.col(source).alias("_from"), F.col(text).alias("_text"))
    rows = _planned(packed.withColumn("_size", word_count("_text")), "_from").select("_row", "_key", "_source", "_size", "_expected")
    drawn = with_copies(rows, "_expected", "_size", key="_key").filter("copies > 0")
    return drawn.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")


def mixture_report(spark: SparkSession, tables: str) -> DataFrame:
    """What the mix takes of each row of the ``documents`` table, in words."""
    sizes = written(spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", "source", word_count().alias("_size")), "mixture_sizes")
    rows = _planned(sizes, "source")
    return with_copies(rows, "_expected", "_size").select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target",
        (F.col("copies") * F.col("_size")).alias("taken"))
