"""Removal of repeated passages with a distributed, sparse suffix array.

A byte goes if some string of ``SPAN`` bytes that covers it also starts anywhere
else.  Not every suffix has to be sorted for that.  Each window of ``SPAN`` bytes
has an anchor, the start of its smallest ``GRAM``-byte hash, and equal windows
have it in the same place; so the suffixes at anchors suffice, and only those
whose hash occurs twice.

Each task sorts its suffixes and sends them, cut into ranges of the suffix
order, as front-coded runs: of each suffix only what differs from the one before.
A loser tree merges the runs of a range.  It keeps how much every candidate has
in common with the last suffix put out, so known prefixes are never compared
again, and the common prefixes of neighbours come out with the order.  They and
the bytes before each anchor say which windows around it occur again.

Equal surroundings within a task are settled there and travel once, so the
copies of a passage cost little however many there are.  A range with too many
suffixes is split by the hash of the anchor.  An anchor that alone has too many,
as in a line that countless texts hold in different surroundings, is not merged:
each task sends every distinct window around it once, as a hash, and the windows
are dealt out by that.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inscribe.llm.bitmaps import hash_filter, passes
from inscribe.llm.texts import byte_codes, column_bytes, mix, powers, slices
from inscribe.sources.stored import written

SPAN, GRAM = 200, 32
BEFORE = SPAN - GRAM  # the most bytes of a window that lie before its anchor
_FILTER_BITS = 1 << 27
_RUN = 40_000  # suffixes of one run
_RANGE = 60_000  # suffixes of one range of the order, and the most of one anchor in it
_HELD = 1 << 19  # windows that a task gathers before it sends them
_SLICE = 1 << 20


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(positions, hashes)`` of the anchors of all windows that lie within one row."""
    if len(data) < SPAN:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = powers(1 << max(20, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_codes()[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[GRAM:] - sums[:-GRAM]) * down[:len(data) - GRAM + 1])
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width * 2 <= BEFORE + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = BEFORE + 1 - width
    least = np.minimum(least[:len(least) - rest], least[rest:])
    whole = np.zeros(len(least) + 1, np.int32)
    some = np.diff(offsets) >= SPAN
    np.add.at(whole, offsets[:-1][some], 1)
    np.add.at(whole, offsets[1:][some] - SPAN + 1, -1)
    place = (least[np.cumsum(whole[:-1]) > 0] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    place = place[np.diff(place, prepend=-1) != 0]
    return place, hashes[place]


def _anchor_counts(docs: DataFrame) -> DataFrame:
    """``(hash, head, n)``: how often each anchor occurs, and its first bytes as a number that sorts like them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 0, _SLICE):
                data, offsets = column_bytes(rows.column(0))
                place, hashes = anchors(data, offsets)
                found, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(_heads(data, place[first])), pa.array(n)],
                    names=["hash", "head", "n"])

    return docs.select("text").mapInArrow(count, "hash bigint, head bigint, n bigint").groupBy("hash", "head").agg(
        F.sum("n").alias("n"))


def _heads(data: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The first seven bytes as a number."""
    out = np.zeros(len(place), np.int64)
    for k in range(7):
        out = (out << 8) | data[place + k]
    return out


def _surroundings(data: np.ndarray, offsets: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(row, ahead, n_ahead, behind, n_behind)``: the bytes from each anchor on, and those before it backwards."""
    row = np.searchsorted(offsets, place, "right") - 1
    n_ahead = np.minimum(offsets[row + 1] - place, SPAN)
    n_behind = np.minimum(place - offsets[row], BEFORE)
    step = np.arange(SPAN)
    ahead = data[np.minimum(place[:, None] + step, len(data) - 1)] * (step < n_ahead[:, None])
    step = np.arange(BEFORE)
    behind = data[np.maximum(place[:, None] - 1 - step, 0)] * (step < n_behind[:, None])
    return row, ahead.astype(np.uint8), n_ahead, behind.astype(np.uint8), n_behind


_RUNS = "range int, size int, common binary, rest binary, facts binary, behind binary, spans binary, windows binary"
_FACTS = np.dtype([("row", "<i8"), ("place", "<i8"), ("n_ahead", "u1"), ("n_behind", "u1"), ("copies", "u1")])
_SPANS = np.dtype([("row", "<i8"), ("start", "<i8"), ("end", "<i8")])
_WINDOWS = np.dtype([("anchor", "<i8"), ("window", "<u8"), ("row", "<i8"), ("place", "<i8"), ("before", "u1"), ("known", "?")])


class Ranges(NamedTuple):
    """How suffixes are dealt out: range ``i`` of the order has the numbers from ``first[i]`` to ``first[i + 1]``."""

    cuts: np.ndarray
    first: np.ndarray
    hot: np.ndarray  # hashes of the anchors that are too frequent for one task, in order
    groups: int  # of the windows around those

    def of(self, heads: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.cuts, heads, "right")
        return self.first[at] + mix(hashes.view(np.uint64)).view(np.int64) % (self.first[at + 1] - self.first[at])


def _ranges(counts: DataFrame, most: int) -> Ranges:
    """Ranges with about ``most`` suffixes, from the counts of the anchors."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    ranges = min(10_000, max(12, total // most))
    cuts = counts.select(F.percentile_approx("head", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(len(cuts) + 1, np.int64)
        for batch in batches:
            np.add.at(sizes, np.searchsorted(cuts, batch.column(0).to_numpy(), "right"), batch.column(1).to_numpy())
        some = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sizes[some])], names=["range", "n"])

    parts = np.ones(len(cuts) + 1, np.int64)
    for at, n in counts.filter(F.col("n") <= most).select("head", "n").mapInArrow(weigh, "range bigint, n bigint").groupBy(
            "range").agg(F.sum("n")).collect():
        parts[at] = -(-n // most)
    hot = counts.filter(F.col("n") > most).select("hash", "n").toArrow()
    windows = int(hot["n"].to_numpy().sum()) * (BEFORE + 1)
    return Ranges(cuts, np.append(0, np.cumsum(parts)), np.unique(hot["hash"].to_numpy()), 1 + windows // (20 * most))


def _hot_windows(hashes: np.ndarray, ahead: np.ndarray, behind: np.ndarray, facts: np.ndarray, groups: int) -> Iterator[list[tuple]]:
    """Rows with every distinct window around the anchors once, and with the spans of those that occur again here."""
    least, most = np.full(len(facts), SPAN), np.full(len(facts), -1)
    held: list[np.ndarray] = []
    codes, (up, _) = byte_codes(), powers()
    left = np.zeros(len(facts), np.uint64)
    right = (codes[ahead] * up[:SPAN]).sum(axis=1, dtype=np.uint64)
    for d in range(BEFORE + 1):
        if d:
            left = left * np.uint64(0x9E3779B97F4A7C15) + codes[behind[:, d - 1]]
            right = right - codes[ahead[:, SPAN - d]] * up[SPAN - d]
        some = np.flatnonzero((facts["n_ahead"] >= SPAN - d) & (facts["n_behind"] >= d))
        found = np.zeros(len(some), _WINDOWS)
        found["anchor"], found["window"] = hashes[some], mix(left[some] ^ mix(right[some] + np.uint64(d)))
        found["row"], found["place"], found["before"] = facts["row"][some], facts["place"][some], d
        order, new, again = _again(found)
        found["known"][order] = again | (facts["copies"][some] > 1)[order]
        hit = some[found["known"]]
        least[hit] = np.minimum(least[hit], d)
        most[hit] = d
        held.append(found[order[new]])
        if d == BEFORE or sum(map(len, held)) >= _HELD:
            yield _dealt(np.concatenate(held), groups)
            held = []
    yield _settled(_spans(facts, least, most))


def _dealt(windows: np.ndarray, groups: int) -> list[tuple]:
    """The windows as rows, by groups of their hashes."""
    group = (windows["window"] % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    group, windows = group[order], windows[order]
    begins = np.flatnonzero(np.diff(group, prepend=-1))
    return [(-1 - int(group[a]), 0, b"", b"", b"", b"", b"", windows[a:b].tobytes())
            for a, b in zip(begins, np.append(begins, len(group))[1:], strict=True)]


def _again(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(an order, whether each in it is the first of its kind, whether its kind occurs again)``."""
    order = np.lexsort((windows["window"], windows["anchor"]))
    windows = windows[order]
    new = np.ones(len(windows), bool)
    new[1:] = (windows["window"][1:] != windows["window"][:-1]) | (windows["anchor"][1:] != windows["anchor"][:-1])
    kind = np.cumsum(new) - 1
    return order, new, (np.bincount(kind, minlength=1) > 1)[kind]


def _around(windows: np.ndarray) -> np.ndarray:
    """One span for all given windows around the same anchor; they overlap there."""
    windows = windows[np.lexsort((windows["before"], windows["place"], windows["row"]))]
    new = np.ones(len(windows), bool)
    new[1:] = (windows["row"][1:] != windows["row"][:-1]) | (windows["place"][1:] != windows["place"][:-1])
    first = np.flatnonzero(new)
    last = np.append(first, len(windows))[1:] - 1
    spans = np.zeros(len(first), _SPANS)
    spans["row"] = windows["row"][first]
    spans["start"] = windows["place"][last] - windows["before"][last]
    spans["end"] = windows["place"][first] - windows["before"][first] + SPAN
    return spans


def _batch(out: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int32()] + [pa.binary()] * 6
    names = [f.split()[0] for f in _RUNS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=names)


def _spans(facts: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """The bytes covered by the windows with ``least`` to ``most`` bytes before each anchor; none where ``most`` is -1."""
    hit = most >= 0
    spans = np.zeros(int(hit.sum()), _SPANS)
    spans["row"], spans["start"], spans["end"] = facts["row"][hit], (facts["place"] - most)[hit], (facts["place"] - least + SPAN)[hit]
    return spans


def _settled(spans: np.ndarray) -> list[tuple]:
    """A row of its own with a scattered number, so that no range collects what is settled."""
    if not len(spans):
        return []
    own = int(mix(spans["row"][:1].astype(np.uint64) + spans["start"][:1].astype(np.uint64))[0] >> np.uint64(33))
    return [(-1 - own, 0, b"", b"", b"", b"", spans.tobytes(), b"")]


def _run(parts: list[tuple[np.ndarray, ...]], ranges: Ranges) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of one run, settle equal surroundings, and front-code the rest range by range."""
    heads, hashes, ahead, behind, facts = (np.concatenate(x) for x in zip(*parts, strict=True))
    key = np.concatenate([ahead, behind, facts["n_ahead"][:, None], facts["n_behind"][:, None]], axis=1)
    order = np.argsort(np.ascontiguousarray(key).view(f"S{key.shape[1]}").ravel(), kind="stable")
    heads, hashes, ahead, behind, facts, key = (x[order] for x in (heads, hashes, ahead, behind, facts, key))
    new = np.ones(len(order), bool)
    new[1:] = (key[1:] != key[:-1]).any(axis=1)
    group = np.cumsum(new) - 1
    many = np.bincount(group) > 1
    low = np.maximum(0, SPAN - facts["n_ahead"].astype(np.int64))
    high = facts["n_behind"].astype(np.int64)
    settled = many[group] & (low <= high)
    out = _settled(_spans(facts, low, np.where(settled, high, -1)))
    heads, hashes, ahead, behind, facts = (x[new] for x in (heads, hashes, ahead, behind, facts))
    facts["copies"] = 1 + many
    hot = np.isin(hashes, ranges.hot)
    if hot.any():
        for found in _hot_windows(hashes[hot], ahead[hot], behind[hot], facts[hot], ranges.groups):
            if found:
                yield _batch(found)
        heads, hashes, ahead, behind, facts = (x[~hot] for x in (heads, hashes, ahead, behind, facts))
    number = ranges.of(heads, hashes)
    order = np.argsort(number, kind="stable")
    number, ahead, behind, facts = number[order], ahead[order], behind[order], facts[order]
    differ = np.ones((len(number), SPAN + 1), bool)
    differ[1:, :SPAN] = ahead[1:] != ahead[:-1]
    common = differ.argmax(axis=1)
    begins = np.flatnonzero(np.diff(number, prepend=-1))
    common[begins] = 0
    for a, b in zip(begins, np.append(begins, len(number))[1:], strict=True):
        rest = ahead[a:b][np.arange(SPAN) >= common[a:b, None]]
        out.append((int(number[a]), int(b - a), common[a:b].astype(np.uint8).tobytes(), rest.tobytes(),
                    facts[a:b].tobytes(), behind[a:b].tobytes(), b"", b""))
    if out:
        yield _batch(out)


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs with a loser tree: ``(run, index in it, bytes in common with the one before)``.

    A run has its suffixes, all equally long, and what each has in common with
    the one before it.
    """
    k = len(runs)
    common, at, loser, winner = [0] * k, [0] * k, [0] * k, [0] * k + list(range(k))
    now = [keys[0] for keys, _ in runs]

    def second(a: int, b: int) -> bool:
        """Whether ``b`` comes before ``a``; the later one then knows what it has in common with the earlier."""
        if common[a] != common[b]:
            return common[b] > common[a]
        known = common[a]
        if known < 0:
            return False
        x, y = now[a][known:], now[b][known:]
        shared = known + len(x) - ((int.from_bytes(x) ^ int.from_bytes(y)).bit_length() + 7) // 8
        common[a if y < x else b] = shared
        return y < x

    for node in range(k - 1, 0, -1):
        a, b = winner[2 * node], winner[2 * node + 1]
        winner[node], loser[node] = (b, a) if second(a, b) else (a, b)
    best = winner[1] if k > 1 else 0
    while common[best] >= 0:
        yield best, at[best], common[best]
        keys, shared = runs[best]
        at[best] += 1
        if at[best] < len(keys):
            now[best], common[best] = keys[at[best]], shared[at[best]]
        else:
            common[best] = -1
        node = (best + k) // 2
        while node:
            if second(best, loser[node]):
                best, loser[node] = loser[node], best
            node //= 2


def _decoded(size: int, common: bytes, rest: bytes) -> tuple[list[bytes], list[int]]:
    """The suffixes of a front-coded run."""
    keys, at, key, shared = [], 0, b"", list(common)
    for known in shared:
        upto = at + SPAN - known
        key = key[:known] + rest[at:upto]
        keys.append(key)
        at = upto
    return keys, shared


def repeated_around(common: np.ndarray, facts: np.ndarray, behind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(least, most)`` bytes before each anchor with which a window occurs again; ``least`` is ``SPAN`` if none does.

    Suffixes are in order.  A window with ``d`` bytes before the anchor occurs
    again if another suffix agrees in the ``SPAN - d`` bytes from the anchor on,
    which makes them neighbours in the order, and in the ``d`` bytes before.
    """
    least, most = np.full(len(facts), SPAN), np.full(len(facts), -1)
    left = np.zeros(len(facts), np.uint64)
    codes = byte_codes()
    for d in range(BEFORE + 1):
        if d:
            left = left * np.uint64(0x9E3779B97F4A7C15) + codes[behind[:, d - 1]]
        some = np.flatnonzero((facts["n_ahead"] >= SPAN - d) & (facts["n_behind"] >= d))
        block = np.cumsum(common < SPAN - d)[some].astype(np.uint64)
        key = mix(left[some] ^ mix(block))
        order = np.argsort(key)
        same = np.diff(key[order]) == 0
        again = facts["copies"][some] > 1
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        hit = some[again]
        least[hit] = np.minimum(least[hit], d)
        most[hit] = d
    return least, most


def _merged(table: pa.Table) -> pa.Table:
    """The spans that the suffixes or windows of one group prove, and those that were settled before."""
    if table.column("range")[0].as_py() < 0:
        spans, windows = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("spans", _SPANS), ("windows", _WINDOWS)))
        order, _, again = _again(windows)
        windows = windows[order]
        spans = np.concatenate([spans, _around(windows[again & ~windows["known"]])])
        return pa.table({name: spans[name] for name in _SPANS.names})
    runs = [_decoded(*r) for r in zip(*(table.column(c).to_pylist() for c in ("size", "common", "rest")), strict=True)]
    facts = np.concatenate([np.frombuffer(f, _FACTS) for f in table.column("facts").to_pylist()])
    behind = np.concatenate([np.frombuffer(b, np.uint8).reshape(-1, BEFORE) for b in table.column("behind").to_pylist()])
    first = np.cumsum([0] + [len(keys) for keys, _ in runs])
    run, at, common = (np.fromiter(x, np.int64) for x in zip(*merge_runs(runs), strict=True))
    order = first[run] + at
    facts, behind = facts[order], behind[order]
    least, most = repeated_around(common, facts, behind)
    spans = _spans(facts, least, most)
    return pa.table({name: spans[name] for name in _SPANS.names})


def suffix_runs(docs: DataFrame, most: int = _RANGE) -> DataFrame:
    """The front-coded runs of stored rows of ``(row, text)``, and the spans settled in them; one task takes a ``range``.

    A range gets about ``most`` suffixes, however often an anchor occurs.
    """
    counts = written(_anchor_counts(docs).filter("n > 1"), "repeats_anchors")
    ranges = _ranges(counts, most)
    wanted = hash_filter(counts, "hash", _FILTER_BITS)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for rows in slices(batch, 1, _SLICE):
                data, offsets = column_bytes(rows.column(1))
                place, hashes = anchors(data, offsets)
                hashes = hashes.view(np.int64)
                found = passes(wanted.value, hashes)
                place, hashes = place[found], hashes[found]
                names = rows.column(0).to_numpy()
                for low in range(0, len(place), _RUN):
                    some = place[low:low + _RUN]
                    row, ahead, n_ahead, behind, n_behind = _surroundings(data, offsets, some)
                    facts = np.zeros(len(some), _FACTS)
                    facts["row"], facts["place"] = names[row], some - offsets[row]
                    facts["n_ahead"], facts["n_behind"] = n_ahead, n_behind
                    parts.append((_heads(data, some), hashes[low:low + _RUN], ahead, behind, facts))
                    held += len(some)
                    if held >= _RUN:
                        yield from _run(parts, ranges)
                        parts, held = [], 0
        if held:
            yield from _run(parts, ranges)

    return docs.select("row", "text").mapInArrow(runs, _RUNS)


def repeated_spans(docs: DataFrame, most: int = _RANGE) -> DataFrame:
    """``(row, start, end)``: stretches of bytes to remove from stored rows of ``(row, text)``; they may overlap."""
    return suffix_runs(docs, most).groupBy("range").applyInArrow(_merged, "row bigint, start bigint, end bigint")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", most: int = _RANGE) -> DataFrame:
    """One row per input row: ``key, kept, n_bytes, n_removed, n_spans``; ``kept`` holds the remaining bytes.

    Texts are judged as UTF-8 bytes on the input as it is, so all copies of a
    passage go.  NULL counts as empty; texts under ``SPAN`` bytes stay whole.
    ``docs`` must be stored rows.  One task merges about ``most`` suffixes.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("bigint").alias("key"),
                       F.col(text).alias("text"))
    spans = repeated_spans(rows, most).groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                data, offsets = column_bytes(part.column(1))
                out = []
                for i, (starts, ends) in enumerate(zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True)):
                    own = data[offsets[i]:offsets[i + 1]]
                    covered = np.zeros(len(own) + 1, np.int32)
                    np.add.at(covered, np.array(starts or [], np.int64), 1)
                    np.add.at(covered, np.array(ends or [], np.int64), -1)
                    gone = np.cumsum(covered[:-1]) > 0
                    out.append((own[~gone].tobytes(), len(own), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum())))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, t) for c, t in zip(zip(*out, strict=True), (
                        pa.binary(), pa.int64(), pa.int64(), pa.int64()), strict=True))],
                    names=["key", "kept", "n_bytes", "n_removed", "n_spans"])

    return rows.join(written(spans, "repeats_spans"), "row", "left").select("key", "text", "starts", "ends").mapInArrow(
        cut, "key bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint").withColumnRenamed("key", key)


def repeats_report(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of each row of ``documents`` without repeated passages, as a digest."""
    cleaned = without_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return cleaned.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
