"""Packing documents into fixed sequences: concatenate and cut.

All documents form one long run of tokens.  The first pass writes every
document's token ids with its place in the run of its own partition; the
partitions' totals, summed in order, give each partition's offset in the whole.
The second pass cuts the run every ``length`` tokens.  A document that crosses a
cut leaves one piece on either side, each with its place in its document, and
only the last sequence can be short.  No row is shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inscribe.sources.stored import written

END = 1  # the id that closes every document
_CACHED = 1_000_000  # chunks whose ids a worker remembers
_PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")  # a word and the marks after it, without an apostrophe
#: The characters by which byte-level tokenizers spell bytes: printable ones are themselves, the others follow U+0100.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SPELLED = {b: chr(b) for b in _SHOWN} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(_SHOWN)))}


class _Ids(dict):
    """Token ids of text chunks without white space, as little-endian 32-bit numbers; a new chunk is encoded once."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)

    def __missing__(self, chunk: bytes) -> bytes:
        if plain := _PLAIN.fullmatch(text := chunk.decode().lower()):
            letters, marks = plain.groups()
            ids = self._unit(letters) + (self._unit(marks) if marks else b"")
        else:
            found = self.tokenizer.encode(chunk.decode(), add_special_tokens=False).ids
            ids = np.array(found, "<u4").tobytes()
        self[chunk] = ids
        return ids

    def _unit(self, part: str) -> bytes:
        """Letters alone, or marks alone, are one unit of the tokenizer's model, which spells bytes as characters."""
        if (ids := self.get(part)) is None:
            spelled = part if part.isascii() else "".join(map(_SPELLED.__getitem__, part.encode()))
            ids = self[part] = b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(spelled)])
        return ids


@cache
def _ids(definition: str) -> _Ids:
    """What one task has learned serves the next task of the same worker."""
    return _Ids(definition)


def _chunks(text: bytes | None) -> list[bytes]:
    """Chunks between white space, in lower case unless the text may name a special token."""
    text = text or b""
    return (text if b"<|" in text else text.lower()).split()


def tokenized(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids, tokens, part, place)``: token ids, their number and their place in the run of partition ``part``.

    ``tokenizer`` is the path of a tokenizer definition in JSON, for a
    lower-casing tokenizer that splits at white space and between letters and
    marks; then a chunk between white space always has the same ids and is
    encoded once.  NULL counts as empty.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids, part, place = _ids(definition.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = rows.column(1).cast(pa.binary()).to_pylist()
                if len(ids) > _CACHED:
                    ids.clear()
                out = [b"".join(map(ids.__getitem__, _chunks(t))) + end for t in texts]
                sizes = np.array([len(x) // 4 for x in out], np.int64)
                places = place + np.cumsum(sizes) - sizes
                place += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(out, pa.binary()), pa.array(sizes),
                     pa.array(np.full(len(out), part, np.int64)), pa.array(places)],
                    names=["key", "ids", "tokens", "part", "place"])

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, "key bigint, ids binary, tokens bigint, part bigint, place bigint").withColumnRenamed(
        "key", key)


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``key, start, length, ids, doc_tokens, sequence_id, offset``.

    ``start`` counts the document's tokens before the piece, ``offset`` those of
    the sequence; ``ids`` are little-endian 32-bit numbers.  An empty text is its
    end mark alone.  Rows with a repeated or NULL key are documents of their own.
    """
    rows = written(tokenized(docs, tokenizer, key, text), "packing_tokens")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    parts = rows.groupBy("part").agg(F.sum("tokens").alias("sum")).select(
        "part", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("base"))
    first = F.col("base") + F.col("place")
    last = first + F.col("tokens") - 1

    def piece(sequence):
        low = F.greatest(sequence * length, first)
        size = F.least(sequence * length + (length - 1), last) - low + 1
        ids = F.substring("ids", ((low - first) * 4 + 1).cast("int"), (size * 4).cast("int"))
        return F.struct((low - first).alias("start"), size.alias("length"), ids.alias("ids"),
                        F.col("tokens").alias("doc_tokens"), sequence.alias("sequence_id"),
                        (low - sequence * length).alias("offset"))

    cuts = F.sequence(F.floor(first / length), F.floor(last / length))
    return rows.join(F.broadcast(parts), "part").select(key, F.inline(F.transform(cuts, piece)))


def packing_report(spark: SparkSession, tables: str) -> DataFrame:
    """The pieces of the packed ``documents`` table, with a checksum in place of the ids."""
    pieces = pack(spark.read.parquet(f"{tables}/documents.parquet"),
                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
