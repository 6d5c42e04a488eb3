"""Groups of near-duplicate texts: a Jaccard join on rare word n-grams.

A text is the set of hashes of its word n-grams.  All sets are put in one global
order, rare n-grams first; two sets that are similar enough must then share one
of their first few n-grams, so only those are joined.  Pairs are dropped by
length, by the position of the shared n-gram and by how the rest of the two
sets spreads over the hash range, and the remaining ones are compared once.

Equal sets are one node from the start.  A rare n-gram can still be shared by a
large group of near copies.  Its members are first compared with one of them
only; members that this leaves in different components are compared with eight
more, then with 64, until every list has one component or no uncompared pair.
So a group of near copies costs rows in proportion to its size, and no link
between components is missed.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inscribe.llm.bitmaps import hash_filter, passes
from inscribe.llm.texts import Words, mix, slices, words
from inscribe.operators.graph import linked_components
from inscribe.sources.stored import discard, written

CELLS = 1 << 22  # counters of n-gram frequency
_PART = 1 << 16  # counters in one row
_FILTER_BITS = 1 << 24
_SLICE = 1 << 20  # bytes of text that a task takes apart at once
_FACTOR = np.uint64(0x9FB21C651E98DF25)


def shingle_sets(w: Words, n: int) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its word n-grams; a shorter text is one n-gram."""
    grams = np.zeros(len(w.hashes), np.uint64)
    for k in range(n):
        grams[:len(grams) - k] = grams[:len(grams) - k] * _FACTOR + w.hashes[k:]
    grams = mix(grams)
    for low, high in zip(w.first[:-1], w.first[1:], strict=True):
        if high - low >= n:
            yield np.unique(grams[low:high - n + 1])
        elif high > low:
            whole = np.full(1, high - low, np.uint64)
            for h in w.hashes[low:high]:
                whole = whole * _FACTOR + h
            yield mix(whole)
        else:
            yield np.zeros(0, np.uint64)


def _gram_counts(docs: DataFrame, n: int) -> Broadcast:
    """Over all texts, how often the n-grams of each of ``CELLS`` hash classes occur: 16 MB at any corpus size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.uint32)
        for batch in batches:
            for rows in slices(batch, 0, _SLICE):
                for grams in shingle_sets(words(rows.column(0)), n):
                    np.add.at(total, (grams % np.uint64(CELLS)).astype(np.int64), np.uint32(1))
        parts = [zlib.compress(p, 1) for p in total.reshape(-1, _PART)]  # a small task fills few counters
        task = np.full(len(parts), TaskContext.get().partitionId() % 256, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(task), pa.array(parts, pa.binary())],
                                         names=["part", "task", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(_PART, np.uint32)
        for c in table.column("counts"):
            total += np.minimum(np.frombuffer(zlib.decompress(c.as_buffer()), np.uint32), ~total)  # stays at the largest number
        return table.slice(0, 1).select(["part", "task"]).append_column("counts", pa.array([zlib.compress(total, 1)], pa.binary()))

    rows = docs.select("text").mapInArrow(count, "part int, task bigint, counts binary")
    for keys in (["part", "task"], ["part"]):  # in two steps, so that no task gets one row from every other task
        rows = rows.groupBy(*keys).applyInArrow(add, rows.schema)
    rows = written(rows, "gram_counts")  # so that the tasks' counters do not stay on disk
    total = np.zeros((CELLS // _PART, _PART), np.uint32)
    for r in rows.collect():
        total[r.part] = np.frombuffer(zlib.decompress(r.counts), np.uint32)
    discard(rows)
    return docs.sparkSession.sparkContext.broadcast(total.ravel())


def _signature(grams: np.ndarray) -> bytes:
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest()


def _described(docs: DataFrame, n: int, percent: int, counts: Broadcast) -> DataFrame:
    """``(key, size, signature, rare, spread0, spread1)``.

    ``rare`` holds the n-grams to join on, rarest first.  The spread counts the
    n-grams in each sixteenth of the hash range, up to 255, in eight bits each.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 1, _SLICE):
                out = []
                for grams in shingle_sets(words(rows.column(1)), n):
                    size = len(grams)
                    order = np.argsort(counts.value[(grams % np.uint64(CELLS)).astype(np.int64)], kind="stable")
                    rare = grams[order[:size - ceil(size * percent / 100) + 1]] if size else grams
                    spread = np.minimum(np.bincount((grams >> np.uint64(60)).astype(np.int64), minlength=16), 255)
                    out.append((size, _signature(grams), spread.astype(np.uint8).tobytes(), rare.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *(pa.array(c, t) for c, t in zip(zip(*out, strict=True), (
                        pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())), strict=True))],
                    names=["key", "size", "signature", "spread", "rare"])

    return docs.select("key", "text").mapInArrow(
        describe, "key bigint, size bigint, signature binary, spread binary, rare array<bigint>").withColumns({
            f"spread{i}": F.conv(F.hex(F.substring("spread", 8 * i + 1, 8)), 16, -10).cast("bigint") for i in (0, 1)
        }).drop("spread")


def _sets(docs: DataFrame, n: int, wanted: Broadcast) -> DataFrame:
    """``(signature, grams)`` of the texts that ``wanted`` lets pass."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 0, _SLICE):
                held = [g for g in shingle_sets(words(rows.column(0)), n) if len(g)]
                names = [_signature(g) for g in held]
                keys = np.array([int.from_bytes(s[:8], "big", signed=True) for s in names], np.int64)
                some = np.flatnonzero(passes(wanted.value, keys))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[i] for i in some], pa.binary()), pa.array([held[i].tobytes() for i in some], pa.binary())],
                    names=["signature", "grams"])

    return docs.select("text").mapInArrow(sets, "signature binary, grams binary")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets share at least ``percent`` of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                shared = int((y[at] == x).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    rows = pairs.join(sets.select(F.col("node").alias("a"), F.col("grams").alias("x")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("grams").alias("y")), "b").select("a", "b", "x", "y")
    return rows.mapInArrow(compare, "a bigint, b bigint")


def _may_link(percent: int) -> Column:
    """The filters by length, position of the shared n-gram, and spread over the hash range."""
    a, b = F.col("a_size"), F.col("b_size")
    least = F.ceil(percent * (a + b) / (100 + percent))  # n-grams that the two have to share
    after = F.least(a - F.col("a_place"), b - F.col("b_place"))
    part = lambda c, i: F.shiftright(F.col(f"{c}_spread{i // 8}"), 8 * (i % 8)).bitwiseAND(F.lit(0xFF))
    apart = sum(F.abs(part("a", i) - part("b", i)) for i in range(16))
    return (F.least(a, b) * 100 >= percent * F.greatest(a, b)) & (after >= least) & (apart <= a + b - 2 * least)


def _links(lists: DataFrame, compare: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Enough similar pairs ``(a, b)`` to connect all nodes that similar pairs connect; discards ``lists``."""
    found, compared, pivots = None, None, 1
    stored = [lists]
    lists = lists.withColumn("component", F.col("node"))
    while True:
        first = Window.partitionBy("gram").orderBy("node")
        heads = lists.withColumn("turn", F.row_number().over(first)).filter(F.col("turn") <= pivots).drop("turn")
        side = lambda df, s: df.select("gram", *[F.col(c).alias(f"{s}_{c}") for c in df.columns if c != "gram"])
        pairs = side(heads, "a").join(side(lists, "b"), "gram").filter(
            (F.col("a_node") < F.col("b_node")) & (F.col("a_component") != F.col("b_component")) & _may_link(percent)
        ).select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct()
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = written(pairs, "similar_pairs")
        links = compare(pairs)
        found = links if found is None else found.unionByName(links)
        compared = pairs if compared is None else compared.unionByName(pairs)
        components = linked_components(found).withColumnRenamed("component", "now")
        rest = lists.drop("component").join(heads.select("gram", "node"), ["gram", "node"], "left_anti").join(
            components, "node", "left").withColumn("component", F.coalesce("now", "node")).drop("now")
        rest = written(rest, "similar_rest")
        open_lists = rest.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter(
            "low < high").select("gram")
        lists = written(rest.join(open_lists, "gram", "left_semi"), "similar_lists")
        discard(rest, *stored)
        stored = [lists]
        if lists.isEmpty():
            discard(lists)
            return found
        pivots *= 8


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5,
                   percent: int = 80) -> DataFrame:
    """One row per input row: ``key, n_shingles, component_id``.

    Two texts link when their sets of word n-grams share at least ``percent``
    of the union; ``component_id`` is the smallest key that links reach.  A text
    with fewer than ``n`` words is one n-gram; NULL, empty and blank texts have
    none and link with nothing.  Repeated rows are members like any other; a
    row with a NULL key can connect others but never names a component.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    texts = written(_described(docs, n, percent, _gram_counts(docs, n)), "similar_texts")
    sets = written(texts.filter("size > 0").dropDuplicates(["signature"]).select(
        F.monotonically_increasing_id().alias("node"), "signature", "size", "spread0", "spread1", "rare"), "similar_nodes")
    grams = sets.select("node", F.posexplode("rare").alias("place", "gram"))
    shared = grams.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1").select("gram")
    lists = written(grams.join(shared, "gram").join(sets.drop("signature", "rare"), "node"), "similar_lists")
    rows = written(texts.select("key", "size", "signature"), "similar_rows")
    nodes = written(sets.select("node", "signature"), "similar_signatures")
    discard(texts, sets)  # with the n-grams, which only the lists need

    def compare(pairs: DataFrame) -> DataFrame:
        some = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        near = written(nodes.join(some, "node").select(
            "node", "signature", F.conv(F.substring(F.hex("signature"), 1, 16), 16, -10).cast("bigint").alias("hash")),
            "similar_candidates")
        # copies go before the join, which then finds the sets where they are
        sets = _sets(docs, n, hash_filter(near, "hash", _FILTER_BITS)).dropDuplicates(["signature"]).join(near, "signature")
        sets = written(sets.select("node", "grams"), "similar_sets")
        links = written(_similar(pairs, sets, percent), "similar_links")
        discard(near, sets)
        return links

    components = linked_components(_links(lists, compare, percent))
    texts = rows.filter("size > 0").groupBy("signature").agg(F.min("key").alias("key"))
    members = nodes.select("node", "signature").join(texts, "signature").join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    names = members.groupBy("component").agg(F.min("key").alias("component_id"))
    named = members.join(names, "component").select("signature", "component_id")
    found = rows.select("key", "size", "signature").join(named, "signature", "left")
    return found.select(F.col("key").alias(key), F.col("size").alias("n_shingles"),
                        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))


def similarity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of ``documents`` whose word triples agree by at least 90 percent."""
    return similar_groups(spark.read.parquet(f"{tables}/documents.parquet"), n=3, percent=90)


def keep_one_of_each(docs: DataFrame, text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those whose group of similar texts has an earlier row.

    ``docs`` must be stored rows.  Texts without words all stay.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("place"), F.col(text).alias("text"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("all"))
    groups = similar_groups(rows, "place", "text", n, percent)
    later = written(groups.filter("component_id < place").select("place"), "similar_later")
    return rows.join(later, "place", "left_anti").select("all.*")
