"""Hard negatives for contrastive training, found exactly with a tree of distance ranges.

The tree has two levels of ``SPLITS`` split points each.  A row belongs to the
nearest split point of a node, so hyperplanes bound the subtrees; every split
point knows the smallest and the largest distance to the rows of each sibling
subtree.  A search asks for the best rows whose scores lie in a window.  With one
more component that lifts all rows onto a sphere, a window of inner products is
an annulus around the searching row, and a subtree whose ranges do not meet the
annulus is left out.  What remains is compared row by row, so results are exact.

The split points come from ``SAMPLE`` rows; the ranges and the leaves hold all
rows.  A leaf is split into cells of about ``CELL`` rows, and searching rows into
groups of about ``GROUP``, so no task grows with the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inscribe.sources.stored import written

SAMPLE = 4096  # rows from which split points and first score limits are taken
SPLITS = 6
CELL = 16_384
GROUP = 16_384
_TILE = 1 << 21  # scores held at once
_SLACK = 1e-6  # of the sphere's radius: rounding never cuts off a subtree
WINDOWS = "array<struct<name:bigint,low:double,high:double>>"


class Tree(NamedTuple):
    """``nodes[0]`` holds the root's split points, ``nodes[1 + i]`` those of its child ``i``.

    ``low[n, i, j]`` and ``high[n, i, j]`` bound the distances from split point
    ``i`` of node ``n`` to the rows of its subtree ``j``; ``cells`` counts the
    cells of each leaf.
    """

    rows: DataFrame
    radius: float
    width: int
    nodes: np.ndarray
    low: np.ndarray
    high: np.ndarray
    cells: list[int]
    sample: tuple[np.ndarray, np.ndarray, np.ndarray]


def scaled_vectors(table: DataFrame, key: str, vector: str, label: str, scale: float = 256.0) -> DataFrame:
    """``(id, label, vector, square)``: components times ``scale``, rounded down, so that scores are whole numbers.

    Rows without a key, label or vector, or with a component that is NULL or not
    finite, are left out.  Of rows with the same key the one with the smallest
    label, then vector, counts.
    """
    def scale_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(2)
            values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
            ends = np.cumsum(column.value_lengths().to_numpy())
            parts = np.split(values, ends[:-1]) if len(ends) else []
            square = np.array([p @ p for p in parts], float)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([p.tobytes() for p in parts], pa.binary()), pa.array(square)],
                names=["id", "label", "vector", "square"]).filter(pa.array(np.isfinite(square)))

    rows = table.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
                        F.col(vector).cast("array<double>").alias("vector")).dropna()
    rows = rows.mapInArrow(scale_rows, "id bigint, label bigint, vector binary, square double")
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector", "square")).alias("r")).select("id", "r.*")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; a shorter one is filled up with zeros."""
    out = np.zeros((len(column), width))
    for row, data in zip(out, column.to_pylist(), strict=True):
        row[:len(data) // 8] = np.frombuffer(data)
    return out


def _lifted(vectors: np.ndarray, radius: float) -> np.ndarray:
    """One more component puts every row at ``radius`` from the origin."""
    rest = np.sqrt(np.maximum(radius ** 2 - (vectors ** 2).sum(1), 0))
    return np.hstack([vectors, rest[:, None]])


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows ** 2).sum(1)[:, None] + (points ** 2).sum(1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def _far_apart(rows: np.ndarray) -> np.ndarray:
    """Split points: each is the row farthest from those chosen before."""
    chosen = [rows[0]]
    nearest = _distances(rows, rows[:1])[:, 0]
    while len(chosen) < SPLITS:
        chosen.append(rows[nearest.argmax()])
        nearest = np.minimum(nearest, _distances(rows, chosen[-1][None])[:, 0])
    return np.array(chosen)


def _leaves(rows: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leaf of each row, and its distances to the split points of the two nodes above the leaf."""
    first = _distances(rows, nodes[0])
    child = first.argmin(1)
    second = np.empty_like(first)
    for c in np.unique(child):
        second[child == c] = _distances(rows[child == c], nodes[1 + c])
    return child * SPLITS + second.argmin(1), np.hstack([first, second])


def build_tree(vectors: DataFrame) -> Tree:
    """Index stored rows of :func:`scaled_vectors`."""
    square, size = vectors.agg(F.max("square"), F.max(F.length("vector"))).first()
    radius, width = float(square or 0) ** 0.5, (size or 0) // 8
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "label", "vector").toArrow()
    sample = (drawn["id"].to_numpy(), drawn["label"].to_numpy(), _matrix(drawn["vector"].combine_chunks(), width))
    lifted = _lifted(sample[2], radius) if len(drawn) else np.zeros((1, width + 1))
    top = _far_apart(lifted)
    child = _distances(lifted, top).argmin(1)
    nodes = np.array([top] + [_far_apart(lifted[child == c] if (child == c).any() else top) for c in range(SPLITS)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaves = SPLITS ** 2
        count, low, high = np.zeros(leaves, int), np.full((leaves, 2 * SPLITS), np.inf), np.zeros((leaves, 2 * SPLITS))
        for batch in batches:
            leaf, away = _leaves(_lifted(_matrix(batch.column(0), width), radius), nodes)
            np.add.at(count, leaf, 1)
            np.minimum.at(low, leaf, away)
            np.maximum.at(high, leaf, away)
        of, point = np.divmod(np.arange(low.size), 2 * SPLITS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (of, point, count[of], low.ravel(), high.ravel())], names=["leaf", "point", "n", "low", "high"])

    found = vectors.select("vector").mapInArrow(measure, "leaf bigint, point bigint, n bigint, low double, high double")
    low, high = np.full((1 + SPLITS, SPLITS, SPLITS), np.inf), np.zeros((1 + SPLITS, SPLITS, SPLITS))
    cells = [1] * SPLITS ** 2
    ranges = found.groupBy("leaf", "point").agg(F.sum("n"), F.min("low"), F.max("high")).collect()
    for leaf, point, count, least, most in ranges:  # a fixed number of rows
        (c, j), second = divmod(leaf, SPLITS), point >= SPLITS
        at = (1 + c, point - SPLITS, j) if second else (0, point, c)
        low[at], high[at] = min(low[at], least), max(high[at], most)
        cells[leaf] = max(1, -(-count // CELL))
    return Tree(vectors, radius, width, nodes, low, high, cells, sample)


def search(tree: Tree, queries: DataFrame, most: int, same_label: bool) -> DataFrame:
    """For each window of each searching row the ``most`` best rows: ``id, window, rank, found, score``.

    ``queries`` holds stored rows ``(id, label, vector, windows)``, see
    ``WINDOWS``; both limits of a window are included.  Only rows of the same, or
    only of other, labels are found, never the searching row.  Higher scores come
    first, then smaller ids.
    """
    rows, *tree = tree  # the functions below travel to the tasks without the table
    radius, width, nodes, low, high, cells, sample = tree
    groups = max(1, -(-queries.count() // GROUP))
    schema = pa.schema([("leaf", pa.int64()), ("id", pa.int64()), ("label", pa.int64()), ("vector", pa.binary()),
                        ("windows", pa.list_(pa.struct([("name", pa.int64()), ("low", pa.float64()), ("high", pa.float64())])))])
    columns = f"leaf bigint, id bigint, label bigint, vector binary, windows {WINDOWS}"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, _ = _leaves(_lifted(_matrix(batch.column(2), width), radius), nodes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaf), *batch.columns, pa.nulls(len(leaf), schema.field(4).type)], schema=schema)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                q = _Queries(batch.column(0), batch.column(1), batch.column(2), batch.column(3), width)
                least = q.low.copy()
                for w, ids, scores in q.matches(*sample, same_label, most):
                    enough = np.flatnonzero(np.bincount(w, minlength=len(least)) >= most)
                    last = np.searchsorted(w, enough) + most - 1
                    least[enough] = scores[last]
                visit = _visited(q, least, radius, nodes, low, high)
                for leaf in np.flatnonzero(visit.any(0)):
                    kept = np.flatnonzero(visit[:, leaf])
                    of, first = np.unique(q.of[kept], return_index=True)
                    windows = pa.StructArray.from_arrays(
                        [pa.array(q.name[kept]), pa.array(least[kept]), pa.array(q.high[kept])], names=["name", "low", "high"])
                    take = batch.take(pa.array(of))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(of), leaf)), *take.columns[:3],
                         pa.ListArray.from_arrays(pa.array(np.append(first, len(kept)), pa.int32()), windows)], schema=schema)

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        asks = cell["windows"].is_valid()
        points, seekers = cell.filter(asks.to_numpy() == np.False_), cell.filter(asks)
        ids, labels = points["id"].to_numpy(), points["label"].to_numpy()
        vectors = _matrix(points["vector"].combine_chunks(), width) if len(points) else np.zeros((0, width))
        out = []
        step = max(1, _TILE // max(1, 8 * len(points)))
        for at in range(0, len(seekers) if len(points) else 0, step):
            part = seekers.slice(at, step).combine_chunks()
            q = _Queries(*(part[c].combine_chunks() for c in ("id", "label", "vector", "windows")), width)
            out += [(q.id[q.of[w]], q.name[w], found, scores) for w, found, scores in q.matches(ids, labels, vectors, same_label, most)]
        merged = [np.concatenate(c) for c in zip(*out, strict=True)] or [np.zeros(0, int)] * 3 + [np.zeros(0)]
        return pa.table(dict(zip(("id", "window", "found", "score"), merged, strict=True)))

    leaf_cells = F.element_at(F.array(*map(F.lit, cells)), (F.col("leaf") + 1).cast("int"))
    placed = rows.select("id", "label", "vector").mapInArrow(place, columns).withColumns({
        "cell": F.pmod(F.xxhash64("id"), leaf_cells), "group": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))})
    sent = queries.select("id", "label", "vector", F.col("windows").cast(WINDOWS)).mapInArrow(send, columns).withColumns({
        "cell": F.explode(F.sequence(F.lit(0), leaf_cells - 1)),
        "group": F.pmod(F.hash("id"), F.lit(groups))})
    found = placed.unionByName(sent).groupBy("leaf", "cell", "group").applyInArrow(
        compare, "id bigint, window bigint, found bigint, score double")
    order = Window.partitionBy("id", "window").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).select(
        "id", "window", "rank", "found", F.col("score").cast("bigint").alias("score"))


class _Queries:
    """Searching rows with their windows in flat arrays; ``of`` is the row of each window."""

    def __init__(self, ids: pa.Array, labels: pa.Array, vectors: pa.Array, windows: pa.Array, width: int):
        self.id, self.label, self.vectors = ids.to_numpy(), labels.to_numpy(), _matrix(vectors, width)
        self.of = np.repeat(np.arange(len(ids)), windows.value_lengths().to_numpy())
        self.name, self.low, self.high = (c.to_numpy() for c in windows.flatten().flatten())

    def matches(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same: bool,
                most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The best ``most`` rows of each window, as window numbers in order, ids and scores."""
        scores = self.vectors @ vectors.T
        fits = ((self.label[:, None] == labels) == same) & (self.id[:, None] != ids)
        step = max(1, _TILE // max(1, len(ids)))
        for at in range(0, len(self.of), step):
            of = self.of[at:at + step]
            own = scores[of]
            inside = fits[of] & (own >= self.low[at:at + step, None]) & (own <= self.high[at:at + step, None])
            w, row = np.nonzero(inside)
            value = own[w, row]
            order = np.lexsort((ids[row], -value, w))
            w = w[order]
            kept = np.arange(len(w)) - np.searchsorted(w, w) < most
            yield w[kept] + at, ids[row[order[kept]]], value[order[kept]]


def _visited(q: _Queries, least: np.ndarray, radius: float, nodes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which leaves each window's annulus can meet."""
    squares = (q.vectors ** 2).sum(1)[q.of] + radius ** 2
    slack = _SLACK * (1 + radius)
    inner = np.sqrt(np.maximum(squares - 2 * q.high, 0)) - slack
    outer = np.sqrt(np.maximum(squares - 2 * least, 0)) + slack
    lifted = np.hstack([q.vectors, np.zeros((len(q.vectors), 1))])

    def meets(node: int) -> np.ndarray:
        away = _distances(lifted, nodes[node])[q.of][:, :, None]
        near, far = low[node], high[node]
        return ((near <= away + outer[:, None, None]) & (far >= away - outer[:, None, None])
                & (away + far >= inner[:, None, None]) & (near <= far)).all(1)

    children = np.stack([meets(1 + c) for c in range(SPLITS)], 1)
    return (meets(0)[:, :, None] & children).reshape(len(q.of), -1)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` holds rows of :func:`scaled_vectors`, ``anchors`` says which of
    them search.  An anchor's positives are the best rows of its label.  For each,
    the negatives are the best rows of other labels whose scores lie between the
    two percentages of the positive's score; fewer are returned where there are
    fewer, and none for an anchor without positives.
    """
    tree = build_tree(written(vectors, "negatives_vectors"))
    asking = tree.rows.filter(anchors).select("id", "label", "vector")
    everything = F.expr("array(named_struct('name', 0L, 'low', double('-inf'), 'high', double('inf')))")
    near = written(search(tree, asking.withColumn("windows", everything), positives, True), "negatives_positives")
    score = F.col("score")
    windows = near.groupBy("id").agg(F.collect_list(F.struct(
        F.col("found").alias("name"), F.ceil(score * low_percent / 100).cast("double").alias("low"),
        F.floor(score * high_percent / 100).cast("double").alias("high"))).alias("windows"))
    found = search(tree, asking.join(windows, "id"), negatives, False)
    names = near.select("id", F.col("found").alias("window"), F.col("score").alias("positive_score"))
    return found.join(names, ["id", "window"]).select(
        F.col("id").alias("anchor_id"), F.col("window").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
