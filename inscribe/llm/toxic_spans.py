"""Toxic passages tagged by a linear-chain conditional random field.

Labels say only whether a whole text is toxic.  A word is therefore labelled
toxic for training if its text is and it has one of the few features (a word or
the beginning of one) that tell the toxic texts from the others.  The field
learns from these labels how strongly each feature speaks for a toxic word and
how likely toxic words follow each other.  Its marginals give each word a
probability; neighbouring toxic words form a span, and the expected number of
toxic words, absolute and per word, gives the score of the text.

The messages of the forward and backward pass are ratios between two states.
They are computed for all words of a batch at once and repeated until none
changes, which is when each equals the one of the usual left-to-right pass; far
words hardly matter, so this takes a few repetitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inscribe.llm.texts import Words, hashed, slices, words

SLOTS = 1 << 18
SAMPLE = 3000  # labelled texts to learn from at most, a quarter of them toxic
CHARACTERS = 16_000_000  # of all texts to learn from at most, a quarter in toxic ones
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_HEADS = (4, 5, 6, 8)  # bytes


class Model(NamedTuple):
    """``moves[i, j]``: weight of state j after state i; ``fit`` turns the features of a text into a score."""

    weights: np.ndarray
    moves: np.ndarray
    fit: np.ndarray


def features(w: Words) -> np.ndarray:
    """For each word the table slots of the word and of its beginnings."""
    sides = [w.hashes] + [hashed(w.data, w.start, np.minimum(w.start + n, w.end)) for n in _HEADS]
    salts = np.arange(1, len(sides) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return np.stack([((s ^ salt) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(46)).astype(np.int32)
                     for s, salt in zip(sides, salts, strict=True)])


def marginals(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(p, ahead, behind)``: each word's probability of being toxic, and the two passes' ratios of toxic to clean.

    ``scores`` weigh toxic against clean for each word; rows begin at ``first``.
    """
    weight, m = np.exp(np.clip(scores, -30, 30)), np.exp(moves)
    starts = np.zeros(len(scores) + 1, bool)
    starts[first] = True
    ahead, behind = weight.copy(), np.ones(len(scores))
    while len(scores):
        new = np.empty_like(ahead)
        new[0] = 1
        new[1:] = (m[0, 1] + m[1, 1] * ahead[:-1]) / (m[0, 0] + m[1, 0] * ahead[:-1])
        new[starts[:-1]] = 1
        new *= weight
        back = np.ones_like(behind)
        after = (weight * behind)[1:]
        back[:-1] = (m[1, 0] + m[1, 1] * after) / (m[0, 0] + m[0, 1] * after)
        back[starts[1:]] = 1
        same = np.allclose(new, ahead, 1e-6, 0) and np.allclose(back, behind, 1e-6, 0)
        ahead, behind = new, back
        if same:
            break
    odds = ahead * behind
    return odds / (1 + odds), ahead, behind


class Part(NamedTuple):
    """Some of the texts to learn from: the features of their words, where each text begins, and which are toxic."""

    slots: np.ndarray
    first: np.ndarray
    toxic: np.ndarray

    def row(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.toxic)), np.diff(self.first))

    def begins(self) -> np.ndarray:
        """The first word of each text that has words."""
        return self.first[:-1][np.diff(self.first) > 0]


def _parts(texts: list[str], toxic: list[bool]) -> Iterator[Part]:
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string()), pa.array(toxic, pa.bool_())], names=["text", "toxic"])
    for rows in slices(batch, 0, 1 << 20):
        w = words(rows.column(0), _LETTERS)
        yield Part(features(w), w.first, rows.column(1).to_numpy(zero_copy_only=False))


def _word_labels(parts: list[Part]) -> list[np.ndarray]:
    """For each part its words of toxic texts with a telling feature, as 1.

    These are the few features that explain the toxic texts: again and again
    the one that occurs in most texts not yet explained, out of those that are
    much more frequent in toxic texts.  Words that merely repeat in copies of a
    toxic text are not needed and stay clean.
    """
    in_clean, in_toxic, held, before = np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64), [], 0
    for part in parts:
        row = part.row() * SLOTS
        seen = np.unique(np.concatenate([np.unique(row + side) for side in part.slots]))
        bad = part.toxic[seen // SLOTS]
        in_clean += np.bincount(seen[~bad] % SLOTS, minlength=SLOTS)
        in_toxic += np.bincount(seen[bad] % SLOTS, minlength=SLOTS)
        held.append(seen[bad] + before * SLOTS)
        before += len(part.toxic)
    left = np.concatenate([part.toxic for part in parts])
    bad, clean = left.sum(), max(1, (~left).sum())
    telling = (in_toxic / bad > 8 * (in_clean + 1) / clean) & (in_toxic >= max(3, bad / 50))
    seen = np.concatenate(held)
    seen = seen[telling[seen % SLOTS]]
    texts, feature, chosen = seen // SLOTS, seen % SLOTS, np.zeros(SLOTS, bool)
    while True:
        gain = np.bincount(feature[left[texts]], minlength=SLOTS)
        best = int(gain.argmax())
        if gain[best] < 2:
            return [(part.toxic[part.row()] & chosen[part.slots].any(axis=0)).astype(float) for part in parts]
        chosen[best] = True
        left[texts[feature == best]] = False


def _text_features(p: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row for each text: expected toxic words, absolute and per word, on a log scale."""
    sums = np.concatenate([[0], np.cumsum(p)])
    expected, n = sums[first[1:]] - sums[first[:-1]], np.diff(first)
    return np.stack([np.ones(len(n)), np.log(expected + 0.05), np.log(expected / np.maximum(n, 1) + 1e-3)], axis=1)


def learn(texts: list[str], toxic: list[bool], steps: int = 25) -> Model:
    """Fit the field on word labels, then the score on text labels.

    Each step adds up what the parts of the texts say, so only their features are held all the time.
    """
    parts = list(_parts(texts, toxic))
    labels = _word_labels(parts)
    weights = np.zeros(SLOTS)
    pace_w, pace_m = np.full(SLOTS, 1e-3), np.full((2, 2), 1e-3)
    seen = np.zeros((2, 2))
    for part, label in zip(parts, labels, strict=True):
        at = _followers(part)
        np.add.at(seen, (label[at - 1].astype(int), label[at].astype(int)), 1)
    moves = np.log((seen + 1) / (seen + 1).sum(axis=1, keepdims=True))
    for _ in range(steps):
        gradient, pairs, m = -0.01 * weights, np.zeros((2, 2)), np.exp(moves)
        for part, label in zip(parts, labels, strict=True):
            scores = weights[part.slots].sum(axis=0)
            p, ahead, behind = marginals(scores, part.begins(), moves)
            for side in part.slots:
                gradient += np.bincount(side, label - p, SLOTS)
            at = _followers(part)
            before, after = ahead[at - 1], np.exp(np.clip(scores, -30, 30))[at] * behind[at]
            whole = m[0, 0] + m[0, 1] * after + before * (m[1, 0] + m[1, 1] * after)
            pairs += m * [[(1 / whole).sum(), (after / whole).sum()], [(before / whole).sum(), (before * after / whole).sum()]]
        moved = seen - pairs - 0.01 * moves
        pace_w += gradient ** 2
        pace_m += moved ** 2
        weights += 0.5 * gradient / np.sqrt(pace_w)
        moves += 0.2 * moved / np.sqrt(pace_m)
    x = np.concatenate([_text_features(marginals(weights[part.slots].sum(axis=0), part.begins(), moves)[0], part.first)
                        for part in parts])
    rows_toxic, fit = np.array(toxic, bool), np.zeros(3)
    for _ in range(25):  # Newton steps of a logistic regression
        q = 1 / (1 + np.exp(-x @ fit))
        fit += np.linalg.solve((x * (q * (1 - q))[:, None]).T @ x + 0.01 * np.eye(3), x.T @ (rows_toxic - q) - 0.01 * fit)
    return Model(weights.astype(np.float32), moves, fit)


def _followers(part: Part) -> np.ndarray:
    """The words that have a word before them in their text."""
    inner = np.ones(part.slots.shape[1], bool)
    inner[part.begins()] = False
    return np.flatnonzero(inner)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE, characters: int = CHARACTERS) -> DataFrame:
    """``(text, toxic, turn)`` of at most ``rows`` labelled texts with at most ``characters`` in all, up to a quarter toxic.

    The sample is chosen by key and length, the first by their keys' hashes that
    fit; only its own texts are moved.  Of rows with one key the smallest text
    counts, and a key with both labels is toxic.
    """
    labelled = labels.filter("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    lengths = docs.filter("text IS NOT NULL").groupBy("doc_id").agg(F.max(F.length("text")).alias("length"))
    known = labelled.join(lengths.filter(F.col("length") <= characters // 4), "doc_id").withColumn("turn", F.xxhash64("doc_id"))
    clean, toxic = (known.filter(F.col("toxic") == label).orderBy("turn", "doc_id").limit(most)
                    for label, most in ((0, rows * 3 // 4), (1, rows // 4)))
    so_far = F.sum("length").over(Window.partitionBy("toxic").orderBy("turn", "doc_id"))  # over the sample's rows alone
    share = F.when(F.col("toxic") == 1, characters // 4).otherwise(characters * 3 // 4)
    chosen = clean.unionByName(toxic).withColumn("so_far", so_far).filter(F.col("so_far") <= share)
    return docs.join(F.broadcast(chosen.select("doc_id", "toxic", "turn")), "doc_id").groupBy("doc_id", "toxic", "turn").agg(
        F.min("text").alias("text")).select("text", "toxic", "turn")


def score_texts(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key, score, spans`` with ``(start, end, probability)`` of each toxic passage.

    Offsets count code points.  NULL, empty and blank texts have no words and
    get the low score of an expected count of zero.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed size, see SLOTS

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 1, 1 << 20):
                w = words(rows.column(1), _LETTERS)
                p, scores = _scored(w, shared.value)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(scores), pa.array(_spans(w, p), pa.list_(pa.struct(
                        [("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])))],
                    names=["key", "score", "spans"])

    spans = "array<struct<start: bigint, end: bigint, probability: double>>"
    return docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")).mapInArrow(
        score, f"key bigint, score double, spans {spans}").withColumnRenamed("key", key)


def _scored(w: Words, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of being toxic, and each text's score."""
    p = marginals(model.weights[features(w)].sum(axis=0), w.first[:-1][np.diff(w.first) > 0], model.moves)[0]
    return p, 1 / (1 + np.exp(-_text_features(p, w.first) @ model.fit))


def _spans(w: Words, p: np.ndarray) -> list[list[dict]]:
    """Runs of neighbouring words that are more likely toxic than not."""
    out: list[list[dict]] = [[] for _ in range(len(w.first) - 1)]
    tagged = np.flatnonzero(p > 0.5)
    if not len(tagged):
        return out
    points = np.concatenate([[0], np.cumsum((w.data & 0xC0) != 0x80)])
    row, last = np.searchsorted(w.first, tagged, "right") - 1, -2
    for i, r in zip(tagged.tolist(), row.tolist(), strict=True):
        begin = points[w.offsets[r]]
        if i == last + 1 and out[r]:
            out[r][-1].update(end=int(points[w.end[i]] - begin), probability=max(out[r][-1]["probability"], float(p[i])))
        else:
            out[r].append({"start": int(points[w.start[i]] - begin), "end": int(points[w.end[i]] - begin),
                           "probability": float(p[i])})
        last = i
    return out


def held_out(key: str = "doc_id"):
    """One row in five, by its key, is never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from the labelled rows that are not held out; without both labels every score is low.

    One task fits the model to the sample, whose size has a bound, so only the
    model comes to the driver.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for b in batches for r in b.to_pylist()), key=lambda r: (r["toxic"], r["turn"], r["text"]))
        if any(r["toxic"] == 1 for r in rows):
            model = learn([r["text"] for r in rows], [r["toxic"] == 1 for r in rows])
            yield pa.RecordBatch.from_pylist([{f: part.tobytes() for f, part in model._asdict().items()}])

    found = labelled_sample(docs, labels.filter(~held_out())).coalesce(1).mapInArrow(
        fit, "weights binary, moves binary, fit binary").collect()
    if not found:
        return Model(np.zeros(SLOTS, np.float32), np.zeros((2, 2)), np.array([-5.0, 0, 0]))
    return Model(np.frombuffer(found[0].weights, np.float32), np.frombuffer(found[0].moves).reshape(2, 2),
                 np.frombuffer(found[0].fit))


def toxicity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = toxicity_model(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def drop_toxic(docs: DataFrame, model: Model, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores below ``least``.

    NULL, empty and blank texts have no toxic word and stay, long texts are read
    whole, and repeated rows are judged alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        found = [_scored(words(rows.column(0), _LETTERS), shared.value)[1] for rows in slices(batch, 0, 1 << 20)]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return docs.filter(score(F.col(text)) < least)
