"""Which tokens of two tokenizers cover the same bytes of a text.

Both token sequences are laid over the same bytes.  Where a token of either ends
at the same place, the text is cut; between two cuts lies a group of tokens that
stand for each other, and the two tokens that end at the cut are linked.  Link
counts over a whole corpus tell which token of one vocabulary serves for a token
of the other, for example to start a new vocabulary from a trained model.

Neither tokenizer joins a space to what stands before it, so a text is the
sequence of its chunks, each a space and a word.  A chunk that occurs again is
not aligned again.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inscribe.sources.stored import written

_CACHED = 1 << 20  # chunks or groups that a worker remembers
#: A single space between characters that are surely no white space.
_CUT = re.compile("(?<=[!-~¡-ɏ]) (?=[!-~¡-ɏ])")
#: The characters by which byte-level tokenizers spell bytes: printable ones are themselves, the others follow U+0100.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(b): b for b in _SHOWN} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_SHOWN)))}


class _Chunks(dict):
    """``(tokens of A, tokens of B, groups)`` of chunks, which exclude their leading space; None if bytes get lost."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = {i: bytes(map(_BYTES.get, t)) for t, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.bytes_b = [self._piece(i) for i in range(self.b.get_piece_size())]

    def _piece(self, token: int) -> bytes:
        piece = self.b.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(token) else piece.replace("▁", " ").encode()

    def learn(self, texts: list[list[str]]) -> None:
        """Align the chunks of ``texts`` that are new."""
        new = list(set().union(*texts).difference(self))
        whole = [f" {chunk}" for chunk in new]
        found_a = self.a.encode_batch_fast(whole, add_special_tokens=False)
        for chunk, text, a, b in zip(new, whole, found_a, self.b.encode(new, num_threads=1), strict=True):
            self[chunk] = self._groups(text.encode(), a.ids, b)

    def _groups(self, text: bytes, a: list[int], b: list[int]) -> tuple[int, int, str] | None:
        spelled_a, spelled_b = [self.bytes_a[t] for t in a], [self.bytes_b[t] for t in b]
        if not b"".join(spelled_a) == text == b"".join(spelled_b):
            return None
        ends_a = dict(zip(accumulate(map(len, spelled_a)), range(1, len(a) + 1), strict=True))
        ends_b = dict(zip(accumulate(map(len, spelled_b)), range(1, len(b) + 1), strict=True))
        names_a, names_b = list(map(str, a)), list(map(str, b))
        groups, i, j = [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            upto_a, upto_b = ends_a[end], ends_b[end]
            groups.append(f"{','.join(names_a[i:upto_a])}|{','.join(names_b[j:upto_b])}")
            i, j = upto_a, upto_b
        return len(a), len(b), ";".join(groups)


@cache
def _chunks(byte_level: str, pieces: bytes) -> _Chunks:
    """What one task has learned serves the next task of the same worker."""
    return _Chunks(byte_level, pieces)


def align(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_a, n_b, groups)``: numbers of tokens, and the groups as ``a1,a2|b1;a3|b2,b3`` with decimal ids.

    ``byte_level`` is the path of a byte-level tokenizer's definition in JSON,
    ``pieces`` that of a SentencePiece model with byte fallback that puts a space
    before a text; the first one gets that space too.  Special tokens in a text are
    plain text.  A NULL or empty text, or one of which a tokenizer changes a byte,
    has no tokens and empty groups.  Rows with a repeated or NULL key stay rows of
    their own; a long text is aligned whole.
    """
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        models = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        chunks = _chunks(*models.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                if len(chunks) > _CACHED:
                    chunks.clear()
                texts, out = [_CUT.split(t) if t else [] for t in rows.column(1).to_pylist()], []
                chunks.learn(texts)
                for text in texts:
                    parts = [chunks[c] for c in text]
                    if None in parts or not parts:
                        out.append((0, 0, ""))
                    else:
                        a, b, groups = zip(*parts, strict=True)
                        out.append((sum(a), sum(b), ";".join(groups)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *(pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.string()),
                                                                      strict=True))], names=["key", "n_a", "n_b", "groups"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, n_a bigint, n_b bigint, groups string").withColumnRenamed("key", key)


def _link(group: str) -> tuple[int, int]:
    """The two tokens that end with a group."""
    a, b = group.split("|")
    return int(a.rpartition(",")[2]), int(b.rpartition(",")[2])


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(a, b, links)``: how often two tokens end together in all of ``aligned``.

    Of two linked tokens one ends with the other, so there are at most as many
    pairs as the two vocabularies have characters, whatever the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: Counter[tuple[int, int]] = Counter()
        groups: Counter[str] = Counter()

        def settle() -> None:
            for group, n in groups.items():
                links[_link(group)] += n
            groups.clear()

        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    groups.update(text.split(";"))
                if len(groups) > _CACHED:
                    settle()
        settle()
        a, b = zip(*links, strict=True) if links else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(links.values(), pa.int64())], names=["a", "b", "links"])

    counted = aligned.select("groups").mapInArrow(count, "a bigint, b bigint, links bigint")
    return counted.groupBy("a", "b").agg(F.sum("links").alias("links"))


class _Scores(dict):
    """For groups: how often their link occurs, and whether no other link of its second token occurs more often."""

    def __init__(self, a: np.ndarray, b: np.ndarray, links: np.ndarray):
        most = np.zeros(int(b.max(initial=0)) + 1, np.int64)
        np.maximum.at(most, b, links)
        pairs, scores = zip(a.tolist(), b.tolist(), strict=True), zip(links.tolist(), (links == most[b]).tolist(), strict=True)
        self.of_link = dict(zip(pairs, scores, strict=True))

    def __missing__(self, group: str) -> tuple[int, bool]:
        self[group] = out = self.of_link[_link(group)]
        return out


def score_links(aligned: DataFrame, counts: DataFrame, key: str = "doc_id") -> DataFrame:
    """``aligned`` with ``n_groups, n_links, n_best, count_sum``.

    ``n_best`` counts the links that are their second token's most frequent ones,
    ties included; ``count_sum`` adds up how often each link occurs in all.
    """
    table = counts.toArrow()  # bounded by the vocabularies, see link_counts
    pairs = aligned.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("a", "b", "links")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _Scores(*pairs.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows, out = batch.slice(at, 200), []
                if len(scores) > _CACHED:
                    scores.clear()
                for text in rows.column(3).to_pylist():
                    links, best = zip(*map(scores.__getitem__, text.split(";")), strict=True) if text else ((), ())
                    out.append((len(links), len(links), sum(best), sum(links)))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *(pa.array(c, pa.int64()) for c in zip(*out, strict=True))],
                    names=["key", "n_a", "n_b", "groups", "n_groups", "n_links", "n_best", "count_sum"])

    rows = aligned.select(F.col(key).alias("key"), "n_a", "n_b", "groups")
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(score, f"key {kind}, n_a bigint, n_b bigint, groups string, n_groups bigint, n_links bigint, "
                                  "n_best bigint, count_sum bigint").withColumnRenamed("key", key)


def alignment_report(spark: SparkSession, tables: str) -> DataFrame:
    """How two public tokenizers agree on each text of the ``documents`` table, with a digest in place of the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = written(align(spark.read.parquet(f"{tables}/documents.parquet"), f"{folder}/byte_bpe_50k.json",
                            f"{folder}/piece_bpe_32k.model"), "alignment")
    return score_links(aligned, link_counts(aligned)).withColumn(
        "groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
