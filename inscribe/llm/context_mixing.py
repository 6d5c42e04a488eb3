"""Language-model scores from logistic mixing of hashed context predictors.

A text is read as lower-cased words with one separator after each.  Every byte
is a path through a binary code tree, and at each fork several predictors give
the odds of the next bit from what came before: the last 2, 4 and 6 bytes, the
word so far, and the word so far with the word before.  Their counts come from
the whole training part of the corpus and live in one hashed table of fixed
size.  A mixer adds up the predictors' log-odds with weights that depend on how
many of the contexts have been seen before; a last table refines the mixed odds.
Weights and refinement are fitted to every training text, with the text's own
counts taken out.

No predictor looks further back than the word before, so a word costs the same
after the same word.  Each task works out every pair of words once for many
texts and counts how often it occurs.

Beside it stands a plain word model.  The counts of the most frequent words
travel to every task; occurrences of all other words are joined with theirs.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inscribe.llm.texts import LOWER, Words, byte_codes, column_bytes, mix, powers, slices, words
from inscribe.sources.stored import written

CONTEXTS = 5
_BITS = 20
CELLS = CONTEXTS << _BITS  # a part of the table for each kind of context
FREQUENT = 400_000  # words whose counts every task gets
_BACK = (2, 4, 6)  # bytes
_BLOCK = 128 << 10  # bytes whose odds are formed at once
_PART = 1 << 16
_BINS = 24
_SUMS = CONTEXTS * (CONTEXTS + 1) + 2 * (_BINS + 1)  # for each number of known contexts
_END = np.array([0x5851F42D4C957F2D], np.uint64)  # the token that ends a text
_LAST = np.array([(1 << 8 * n) - 1 for n in range(8)], np.uint64)  # masks of the last n bytes
_COUNTS = np.append(np.arange(48), np.geomspace(48, 2 ** 32, 208)).astype(np.float32)  # that a byte can tell apart
_STEPS = 8  # of a table of log-odds in bytes, for each unit
_FACTOR = np.uint64(0x9FB21C651E98DF25)
_PARTS = np.arange(CONTEXTS, dtype=np.uint32)[:, None] << np.uint32(_BITS)
_SALTS = np.arange(1, CONTEXTS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


class Code(NamedTuple):
    """A binary code for bytes: its length, and by level the bit and the (scrambled) number of the fork."""

    length: np.ndarray
    bits: np.ndarray
    forks: np.ndarray


class Pairs(NamedTuple):
    """Different pairs of words in some texts; ``start`` to ``final`` describe the second word."""

    start: np.ndarray
    end: np.ndarray
    final: np.ndarray  # whether the text ends with it
    previous: np.ndarray  # hash of the first word, 0 at the beginning of a text
    recent: np.ndarray  # last bytes of the first word and its separator
    n: np.ndarray  # occurrences
    of: np.ndarray  # the pair of each word of the texts
    first: np.ndarray  # the first word of each text


class Counts(NamedTuple):
    """The zeros and ones of each cell."""

    levels: np.ndarray  # both in two bytes, rounded down to one of _COUNTS
    less_one: np.ndarray  # by cell and bit, the log-odds when one such bit is taken out, as in odds_table

    def without(self, cells: np.ndarray, bits: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Zeros and ones when ``own`` bits are taken out."""
        both = self.levels.take(cells)
        n0, n1 = _COUNTS.take(both & 0xFF), _COUNTS.take(both >> 8)
        return np.maximum(n0 - own * (bits == 0), 0), np.maximum(n1 - own * (bits == 1), 0)


class Mixer(NamedTuple):
    weights: np.ndarray  # by number of known long contexts, and context
    refined: np.ndarray  # by the same number, and bin of the mixed log-odds


def byte_code(counts: np.ndarray) -> Code:
    """A Huffman code, so that a frequent byte takes few predictions."""
    heap = [(int(c) + 1, b, (b,)) for b, c in enumerate(counts)]
    heapq.heapify(heap)
    path: list[list[tuple[int, int]]] = [[] for _ in range(256)]
    fork = 255
    while len(heap) > 1:
        fork -= 1
        sides = heapq.heappop(heap), heapq.heappop(heap)
        for bit, (_, _, members) in enumerate(sides):
            for b in members:
                path[b].append((bit, fork))
        heapq.heappush(heap, (sides[0][0] + sides[1][0], sides[0][1], sides[0][2] + sides[1][2]))
    longest = max(map(len, path))
    bits, forks = np.zeros((longest, 256), np.uint8), np.zeros((longest, 256), np.uint32)
    for b, steps in enumerate(path):
        for k, (bit, fork) in enumerate(reversed(steps)):
            bits[k, b], forks[k, b] = bit, fork + 1
    return Code(np.array([len(p) for p in path], np.uint8), bits, forks * np.uint32(0x85EBCA77))


def word_pairs(w: Words) -> Pairs:
    """The different pairs of a word and the word before it; a text without words has one empty word."""
    n = np.diff(w.first)
    empty = np.flatnonzero(n == 0)
    start, end, hashes = (np.insert(x, w.first[empty], 0) for x in (w.start, w.end, w.hashes))
    n = np.maximum(n, 1)
    last = np.cumsum(n) - 1
    first = last - n + 1
    previous = np.zeros(len(hashes), np.uint64)
    previous[1:] = mix(hashes[:-1] + np.uint64(1))
    previous[first] = 0
    key = mix(previous + hashes)
    key[last] = ~key[last]
    order = np.argsort(key)
    new = np.append(True, np.diff(key[order]) != 0)
    begins = np.flatnonzero(new)
    of = np.empty(len(key), np.int64)
    of[order] = np.cumsum(new) - 1
    one = order[begins]
    final = np.zeros(len(key), bool)
    final[last] = True
    follows = previous[one] != 0
    recent = np.where(follows, np.uint64(32), np.uint64(0))
    for back in range(1, max(_BACK)):
        at = end[one - 1] - back
        inside = follows & (at >= start[one - 1])
        recent[inside] |= LOWER[w.data[at[inside]]].astype(np.uint64) << np.uint64(8 * back)
    return Pairs(start[one], end[one], final[one], previous[one], recent, np.diff(np.append(begins, len(key))), of, first)


def stream(data: np.ndarray, p: Pairs) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """``(pairs, begin, bytes, contexts)`` of the second words, about ``_BLOCK`` bytes at a time.

    Each word has its separator behind it and begins at ``begin``.
    """
    upto, low = np.cumsum(p.end - p.start + 1), 0
    while low < len(upto):
        high = max(low + 1, int(np.searchsorted(upto, (upto[low - 1] if low else 0) + _BLOCK, "right")))
        some = slice(low, high)
        yield some, *_contexts(data, p.start[some], p.end[some], p.final[some], p.previous[some], p.recent[some])
        low = high


def _contexts(data: np.ndarray, start: np.ndarray, end: np.ndarray, final: np.ndarray, previous: np.ndarray,
              before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = end - start + 1
    upto = np.cumsum(size)
    begin = upto - size
    source = np.arange(upto[-1]) + np.repeat(start - begin, size)
    out = LOWER[data[np.minimum(source, len(data) - 1)]] if len(data) else np.zeros(len(source), np.uint8)
    out[upto - 1] = np.where(final, 10, 32)
    place = np.arange(len(out)) - np.repeat(begin, size)
    padded = np.append(np.zeros(8, np.uint8), out)
    recent = np.ndarray(len(out), ">u8", padded, strides=(1,)).astype(np.uint64)  # the eight bytes before each
    recent &= _LAST[np.minimum(place, 7)]  # those of the word itself
    recent |= np.repeat(before, size) << (8 * np.minimum(place, 7)).astype(np.uint64)
    contexts = [recent & _LAST[n] for n in _BACK]
    up, down = powers(1 << max(20, int(len(out)).bit_length()))
    sums = np.zeros(len(out) + 1, np.uint64)
    np.cumsum(byte_codes()[out] * up[:len(out)], out=sums[1:])
    so_far = (sums[:-1] - np.repeat(sums[begin], size)) * np.repeat(down[begin], size)
    contexts += [so_far, so_far + np.repeat(mix(previous + np.uint64(1)), size)]
    return begin, out, np.stack([((c + s) * _FACTOR >> np.uint64(32)).astype(np.uint32) for c, s in zip(contexts, _SALTS, strict=True)])


def _forks(out: np.ndarray, contexts: np.ndarray, code: Code) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Level by level of the code tree: ``(positions, bit, cells)`` of the bytes whose code is that long."""
    at, length = np.arange(len(out)), code.length[out]
    for level in range(len(code.bits)):
        stay = np.flatnonzero(length > level)
        if len(stay) < len(at):
            at, out, length, contexts = at[stay], out[stay], length[stay], contexts.take(stay, axis=1)
        if not len(at):
            return
        cells = contexts ^ code.forks[level][out]
        cells *= np.uint32(0x9E3779B1)
        cells >>= np.uint32(32 - _BITS)
        cells += _PARTS
        yield at, code.bits[level][out], cells.view(np.int32)


def _odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-odds of a 1; exactly 0 only where nothing was counted."""
    return (np.log((ones + 0.3) / (zeros + 0.3)) + 1e-3 * (ones + zeros > 0)).astype(np.float32)


def odds_table(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The log-odds of each cell in ``_STEPS`` steps a unit; 0 only where nothing was counted."""
    odds = _odds(zeros, ones)
    steps = np.clip(np.rint(odds * _STEPS), -127, 127).astype(np.int8)
    steps[(steps == 0) & (odds != 0)] = 1
    return steps


def _bins(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lower of the two bins around each log-odds value, and the share of the upper one."""
    scaled = np.clip(x + np.float32(_BINS / 2), np.float32(0), np.float32(_BINS - 1e-3))
    low = scaled.astype(np.int32)
    return low, scaled - low


def _mixed(odds: np.ndarray, known: np.ndarray, mixer: Mixer) -> np.ndarray:
    """The mixed log-odds, averaged with their refinement."""
    x = sum(w.take(known) * o for w, o in zip(mixer.weights.T, odds, strict=True))
    low, part = _bins(x)
    low += known * np.int32(_BINS + 1)
    flat = mixer.refined.ravel()
    below = flat.take(low)
    low += 1
    return (x + below + (flat.take(low) - below) * part) / 2


def cell_counts(zeros: np.ndarray, ones: np.ndarray) -> Counts:
    """The counts in a form that is read fast."""
    low, high = (np.searchsorted(_COUNTS, n, "right") - 1 for n in (zeros, ones))
    less = [odds_table(np.maximum(zeros - 1, 0), ones), odds_table(zeros, np.maximum(ones - 1, 0))]
    return Counts((low | high << 8).astype(np.uint16), np.stack(less, axis=1).ravel())


def first_mixer() -> Mixer:
    """Equal weights and no refinement, before anything is learned."""
    return Mixer(np.full((CONTEXTS + 1, CONTEXTS), 0.3), np.tile(np.arange(_BINS + 1) - _BINS / 2.0, (CONTEXTS + 1, 1)))


def _fitted(odds: np.ndarray, bits: np.ndarray, n: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of a logistic regression, held near equal ones, and their precision; by Newton's method from ``weights``."""
    for _ in range(8):
        p = 1 / (1 + np.exp(-(weights.astype(np.float32) @ odds)))
        precision = ((odds * (n * p * (1 - p))) @ odds.T).astype(np.float64) + np.eye(CONTEXTS)
        move = np.linalg.solve(precision, (odds @ (n * (bits - p))).astype(np.float64) - (weights - 0.3))
        longest = np.abs(move).max()
        weights = weights + move / max(1.0, 2 * longest)
        if longest < 0.05:  # the next step would be far smaller
            break
    return weights, precision


def mixer_sums(text: pa.Array, code: Code, counts: Counts, start: np.ndarray) -> np.ndarray:
    """What the texts say about the mixer, as sums that add up over all texts.

    For each number of known contexts: the precision of the fitted weights, the
    weights times their precision, and the zeros and ones seen in each bin of the
    mixed log-odds.  What a text itself has added to the counts of a pair of
    words is taken out before the odds are formed.  The search for weights begins
    at ``start``, which is moved along.
    """
    w = words(text)
    pairs = word_pairs(w)
    n_texts = len(pairs.first)
    text_of = np.repeat(np.arange(n_texts), np.diff(np.append(pairs.first, len(pairs.of))))
    both = np.sort(pairs.of * n_texts + text_of)
    own_counts = pairs.n / np.bincount(both[np.append(True, np.diff(both) != 0)] // n_texts)
    total = np.zeros((CONTEXTS + 1, _SUMS))
    for some, begin, out, contexts in stream(w.data, pairs):
        size = np.diff(np.append(begin, len(out)))
        at, bits, cells = (np.concatenate(x, axis=-1) for x in zip(*_forks(out, contexts, code), strict=True))
        n, own = (np.repeat(x[some].astype(np.float32), size)[at] for x in (pairs.n, own_counts))
        odds = counts.less_one.take(cells * 2 + bits).astype(np.float32) / _STEPS
        more = np.flatnonzero(own > 1)  # pairs that a text repeats
        odds[:, more] = _odds(*counts.without(cells[:, more], bits[more], own[more]))
        bits = bits.astype(np.float32)
        known = (odds != 0).sum(axis=0, dtype=np.uint8)
        order = np.argsort(known, kind="stable")
        odds, bits, n = odds.take(order, axis=1), bits[order], n[order]
        upto = np.cumsum(np.bincount(known, minlength=CONTEXTS + 1))
        for k in range(1, CONTEXTS + 1):
            of = slice(upto[k - 1], upto[k])
            if upto[k] == upto[k - 1]:
                continue
            start[k], precision = _fitted(odds[:, of], bits[of], n[of], start[k])
            low, part = _bins(start[k].astype(np.float32) @ odds[:, of])
            sides = [np.bincount(low, side * (1 - part), _BINS + 1) + np.bincount(low + 1, side * part, _BINS + 1)
                     for side in (n[of] * (1 - bits[of]), n[of] * bits[of])]
            total[k] += np.concatenate([precision.ravel(), precision @ start[k], *sides])
    return total


def _learned_mixer(docs: DataFrame, code: Code, zeros: np.ndarray, ones: np.ndarray) -> Mixer:
    """The mixer that fits all texts: weights by their precision, and the share of ones in each bin."""
    shared = docs.sparkSession.sparkContext.broadcast((code, cell_counts(zeros, ones)))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, start = np.zeros((CONTEXTS + 1) * _SUMS), first_mixer().weights
        for batch in batches:
            for rows in slices(batch, 0):
                total += mixer_sums(rows.column(0), *shared.value, start).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], names=["place", "total"])

    learned = docs.select("text").mapInArrow(learn, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
    total = np.zeros((CONTEXTS + 1) * _SUMS)
    for r in learned:
        total[r.place] = r.total
    mixer = first_mixer()
    for k, sums in enumerate(total.reshape(CONTEXTS + 1, _SUMS)):
        precision, weighted, n0, n1 = np.split(sums, np.cumsum([CONTEXTS ** 2, CONTEXTS, _BINS + 1]))
        if precision.any():
            mixer.weights[k] = np.linalg.solve(precision.reshape(CONTEXTS, CONTEXTS), weighted)
            even = 2 / (1 + np.exp(-mixer.refined[k]))  # two observations as the mixed odds have them
            mixer.refined[k] = np.log((n1 + even) / (n0 + 2 - even))
    return mixer


def _byte_counts(docs: DataFrame) -> np.ndarray:
    """How often each byte occurs in the lower-cased texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.bincount(column_bytes(batch.column(0))[0], minlength=256)
            n[97:123] += n[65:91]
            n[65:91] = 0
            yield pa.RecordBatch.from_arrays([pa.array(range(256), pa.int32()), pa.array(n)], names=["byte", "n"])

    total = np.zeros(256, np.int64)
    for r in docs.select("text").mapInArrow(count, "byte int, n bigint").groupBy("byte").agg(F.sum("n").alias("n")).collect():
        total[r.byte] = r.n
    return total


def _bit_counts(docs: DataFrame, code: Code) -> tuple[np.ndarray, np.ndarray]:
    """How often each cell was followed by a 0 and by a 1, over all texts: a fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * CELLS, np.uint32)
        for batch in batches:
            for rows in slices(batch, 0):
                w = words(rows.column(0))
                pairs = word_pairs(w)
                for some, begin, out, contexts in stream(w.data, pairs):
                    n = np.repeat(pairs.n[some].astype(np.uint32), np.diff(np.append(begin, len(out))))
                    for at, bit, cells in _forks(out, contexts, code):
                        np.add.at(total, (cells * 2 + bit).ravel(), np.tile(n[at], CONTEXTS))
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
    total = np.zeros((2 * CELLS // _PART, _PART), np.float32)
    for r in rows.toLocalIterator():
        total[r.part] = np.frombuffer(zlib.decompress(r.counts), np.uint32)
    total = total.reshape(-1, 2)
    return total[:, 0], total[:, 1]


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)``: hashes of all tokens of the texts, the end of each text included, with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 0):
                tokens = np.concatenate([words(rows.column(0)).hashes, np.repeat(_END, rows.num_rows)])
                word, n = np.unique(tokens, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``.

    The model learns from the rows for which ``training`` holds.  Scores are
    log10 probabilities; ``base_score`` is that of single words with add-one
    smoothing.  NULL counts as empty, and an empty text is its end alone.
    ``docs`` must be stored rows.  Without training rows all odds are even.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), training.alias("training"))
    train = rows.filter("training")
    code = byte_code(_byte_counts(train))
    zeros, ones = _bit_counts(train, code)
    mixer = _learned_mixer(train, code, zeros, ones)
    table = odds_table(zeros, ones)
    counts = written(word_counts(train), "word_counts")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow().sort_by("word")
    shared = spark.sparkContext.broadcast(
        (table, code, mixer, top["word"].to_numpy(), np.log10(top["n"].to_numpy() + 1.0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, code, mixer, frequent, logs = shared.value
        for batch in batches:
            for rows in slices(batch, 1):
                w = words(rows.column(1))
                bits, size = _text_bits(w, table, code, mixer)
                tokens, n = w.hashes.view(np.int64), np.diff(w.first)
                at = np.minimum(np.searchsorted(frequent, tokens), max(0, len(frequent) - 1))
                found = frequent[at] == tokens if len(frequent) else np.zeros(len(tokens), bool)
                known = np.concatenate([[0], np.cumsum(found)])[w.first]
                sums = np.concatenate([[0], np.cumsum(np.where(found, logs[at], 0) if len(frequent) else found)])[w.first]
                rare = pa.ListArray.from_arrays(pa.array((w.first - known).astype(np.int32)), pa.array(tokens[~found]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(n), pa.array(np.diff(known)), pa.array(np.diff(sums)), rare, pa.array(bits),
                     pa.array(size)], names=["key", "words", "known", "logs", "rare", "bits", "size"])

    found = written(rows.select("key", "text").mapInArrow(
        score, "key bigint, words bigint, known bigint, logs double, rare array<bigint>, bits double, size bigint"
    ).withColumn("row", F.monotonically_increasing_id()), "word_scores")
    rare = found.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs"))
    ends = int(train.count())
    n = F.col("words") + 1
    return found.drop("rare").join(rare, "row", "left").select(
        F.col("key").alias(key), n.alias("n_tokens"),
        (F.col("known") + F.coalesce("more", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(int(size.n)).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + float(np.log10(ends + 1.0))
         - n * float(np.log10(size.n + size.v + 1.0))).alias("base_score"),
        (-F.col("bits") * float(np.log10(2))).alias("score"), (F.col("bits") / F.col("size")).alias("bits_per_byte"))


def _text_bits(w: Words, table: np.ndarray, code: Code, mixer: Mixer) -> tuple[np.ndarray, np.ndarray]:
    """The bits that each text takes, and its normalised bytes."""
    pairs = word_pairs(w)
    bits = np.empty(len(pairs.n))
    mixer = Mixer((mixer.weights / _STEPS).astype(np.float32), mixer.refined.astype(np.float32))
    for some, begin, out, contexts in stream(w.data, pairs):
        cost = np.zeros(len(out), np.float32)
        for at, bit, cells in _forks(out, contexts, code):
            odds = table.take(cells)
            x = _mixed(odds.astype(np.float32), (odds != 0).sum(axis=0, dtype=np.int32), mixer)
            x *= 1 - 2 * bit.astype(np.float32)
            cost[at] += np.maximum(x, 0) + np.log1p(np.exp(-np.abs(x)))
        bits[some] = np.add.reduceat(cost.astype(np.float64), begin)
    size = (pairs.end - pairs.start + 1)[pairs.of]
    return np.add.reduceat(bits[pairs.of], pairs.first) / np.log(2), np.add.reduceat(size, pairs.first)


def scoring_report(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all ``documents``; one in seven, by the checksum of its id, is held out from learning."""
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score_texts(spark.read.parquet(f"{tables}/documents.parquet"), ~held_out())
    return scored.withColumn("held_out", held_out())
