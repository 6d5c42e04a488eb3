"""WARC archives: written as Spark text files, read back as a table of payload chunks.

Spark's text writer ends each record with the two line breaks that the format
asks for, so archives go through the same commit protocol as any table and
reach any file system.  A payload longer than ``SEGMENT`` bytes is split into
continuation records.  Archives are compressed and therefore read by one task
each, line by line: a payload arrives as rows of ``(record, chunk number)`` with
the digest up to that chunk, and no task ever holds a whole oversized payload.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inscribe.session import run_folder
from inscribe.sources.stored import written

SEGMENT = 4 << 20
CHUNK = 1 << 20
SMALLEST_REVISIT = 100  # bytes: a shorter payload is always stored
_BREAK = "\r\n"
CHUNKS = ("record_id string, record_type string, refers_to string, target_uri string, chunk int, data binary, "
          "bytes_so_far bigint, sha256_so_far string, last boolean")


def _lines(*parts: Column | str) -> Column:
    """Header lines; a line with a NULL in it is left out."""
    return F.concat_ws(_BREAK, *[F.lit(p) if isinstance(p, str) else p for p in parts], F.lit(""), F.lit(""))


def write_archives(records: DataFrame, folder: str, date: str = "2027-01-01T00:00:00Z") -> None:
    """Write rows of ``(key, uri, payload)`` as WARC 1.1 files below ``folder``.

    Of equal payloads of at least ``SMALLEST_REVISIT`` bytes the record with the
    smallest key holds the payload and the others refer to it; NULL keys come
    last.  ``records`` must be stored rows, which read the same twice.  A NULL
    payload counts as empty, a NULL address is left out.
    """
    rows = records.select(
        "key", "uri", F.coalesce(F.col("payload"), F.lit("")).cast("binary").alias("payload"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumns({"digest": F.sha2("payload", 256), "size": F.length("payload").cast("bigint")})
    first = F.min(F.struct(F.col("key").isNull().alias("none"), "key", "row")).alias("first")
    groups = written(rows.filter(F.col("size") >= SMALLEST_REVISIT).groupBy("digest").agg(
        first, F.count("*").alias("n")).filter("n > 1").select("digest", "first"), "warc_groups")
    name = lambda key: F.concat(F.lit("<urn:x-record:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))
    rows = rows.join(groups, "digest", "left").withColumn("again", F.coalesce(F.col("row") != F.col("first.row"), F.lit(False)))
    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                  F.concat(F.lit("Content-Length: "), F.col("size").cast("string")))
    pieces = F.when(F.col("again"), 1).otherwise(F.greatest(F.ceil(F.col("size") / SEGMENT), F.lit(1)))
    rows = rows.withColumns({"http": http, "pieces": pieces}).withColumn(
        "piece", F.explode(F.sequence(F.lit(1), F.col("pieces").cast("int"))))
    initial = F.col("piece") == 1
    body = F.when(F.col("again"), F.lit(b"")).otherwise(
        F.substring("payload", (F.col("piece") - 1) * SEGMENT + 1, F.lit(SEGMENT)))
    block = F.concat(F.when(initial, F.col("http")).otherwise("").cast("binary"), body)
    header = _lines(
        "WARC/1.1",
        F.concat(F.lit("WARC-Type: "), F.when(~initial, "continuation").when(F.col("again"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), F.when(initial, name(F.col("key"))).otherwise(
            F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("uri", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(F.col("again"), F.concat(F.lit("WARC-Refers-To: "), name(F.col("first.key")))),
        F.when(F.col("again"), F.lit(
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(F.col("pieces") > 1, F.concat(F.lit("WARC-Segment-Number: "), F.col("piece").cast("string"))),
        F.when(~initial, F.concat(F.lit("WARC-Segment-Origin-ID: "), name(F.col("key")))),
        F.when((F.col("pieces") > 1) & (F.col("piece") == F.col("pieces")), F.concat(
            F.lit("WARC-Segment-Total-Length: "), (F.col("size") + F.octet_length("http")).cast("string"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.length(block).cast("string")))
    rows.select(F.concat(header.cast("binary"), block).cast("string").alias("value")).write.option(
        "lineSep", _BREAK * 2).option("compression", "gzip").text(folder)


class _Reader:
    """Follows one archive line by line and collects finished chunks."""

    def __init__(self, keep_data: bool):
        self.keep_data, self.rows, self.ready = keep_data, [], 0
        self.header: dict[str, str] | None = None
        self.http, self.left, self.record = False, 0, {}

    def feed(self, lines: list[bytes]) -> None:
        at = 0
        while at < len(lines):
            line = lines[at]
            if self.left and not self.http:
                at = self._payload(lines, at)
                continue
            at += 1
            if self.http:
                self.left -= len(line) + 1
                if line == b"\r":
                    self.http = False
                    self._begin_payload()
                elif line[:15].lower() == b"content-length:":
                    self.record["length"] = int(line[15:])
            elif self.header is None:
                if line.startswith(b"WARC/"):
                    self.header = {}
            elif line == b"\r":
                self._begin_record()
            else:
                name, _, value = line.decode(errors="replace").partition(":")
                self.header[name.strip().lower()] = value.strip()

    def _begin_record(self) -> None:
        h, self.left = self.header, int(self.header.get("content-length", 0))
        self.header = None
        if h.get("warc-type") == "continuation":
            self.record["open"] = "warc-segment-total-length" not in h
            if not self.left:
                self._end_block()
            return
        self.record = {
            "id": h.get("warc-record-id"), "type": h.get("warc-type"), "refers": h.get("warc-refers-to"),
            "uri": h.get("warc-target-uri"), "digest": h.get("warc-payload-digest", "").removeprefix("sha256:") or None,
            "open": h.get("warc-segment-number") == "1" and "warc-segment-total-length" not in h,
            "hash": hashlib.sha256(), "chunk": 0, "bytes": 0, "held": [], "size": 0, "length": None}
        self.http = self.left > 0 and "msgtype=response" in h.get("content-type", "")
        if not self.http:
            self._begin_payload()

    def _begin_payload(self) -> None:
        if not self.left:
            self._end_block()

    def _payload(self, lines: list[bytes], at: int) -> int:
        held, size = [], 0
        room = min(self.left, CHUNK - self.record["size"])
        while at < len(lines) and size < room:
            held.append(lines[at])
            size += len(lines[at]) + 1
            at += 1
        data = b"\n".join(held) + b"\n"
        data = data[:self.left]  # the line that ends the record also has its line break
        self.left -= len(data)
        r = self.record
        r["hash"].update(data)
        r["bytes"] += len(data)
        r["size"] += len(data)
        if self.keep_data:
            r["held"].append(data)
        if not self.left:
            self._end_block()
        elif r["size"] >= CHUNK:
            self._emit(False)
        return at

    def _end_block(self) -> None:
        if not self.record["open"]:
            self._emit(True)
        elif self.record["size"] >= CHUNK:  # the next segment begins with a new chunk
            self._emit(False)

    def _emit(self, last: bool) -> None:
        r = self.record
        again = r["type"] == "revisit"
        self.rows.append((
            r["id"], r["type"], r["refers"], r["uri"], r["chunk"], b"".join(r["held"]) if self.keep_data else None,
            r["length"] if again else r["bytes"], r["digest"] if again else r["hash"].hexdigest(), last))
        self.ready += r["size"]
        r["chunk"], r["held"], r["size"] = r["chunk"] + 1, [], 0


def read_archives(spark: SparkSession, folder: str, keep_data: bool = True) -> DataFrame:
    """The records of gzip-compressed WARC files as chunk rows, see ``CHUNKS``.

    ``bytes_so_far`` and ``sha256_so_far`` cover the payload up to the end of the
    chunk, so the row with ``last`` describes the whole payload.  A revisit has
    one row without data, with the length and digest that it states.
    ``keep_data=False`` leaves ``data`` NULL.
    """
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("target_uri", pa.string()), ("chunk", pa.int32()), ("data", pa.binary()),
                        ("bytes_so_far", pa.int64()), ("sha256_so_far", pa.string()), ("last", pa.bool_())])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(keep_data)

        def taken() -> pa.RecordBatch:
            rows, reader.rows, reader.ready = reader.rows, [], 0
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                reader.feed(batch.column(0).slice(at, 1000).to_pylist())
                if reader.ready > 8 * CHUNK or len(reader.rows) > 2000:
                    yield taken()
        if reader.rows:
            yield taken()

    lines = spark.read.option("lineSep", "\n").text(folder).select(F.col("value").cast("binary"))
    return lines.mapInArrow(follow, CHUNKS)


def archive_report(spark: SparkSession, tables: str) -> DataFrame:
    """Archives the ``pages`` table, reads the archives back and describes every record."""
    folder = run_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet").select(
        F.col("page_id").alias("key"), F.col("url").alias("uri"), F.col("html").alias("payload")), folder)
    number = lambda c: F.regexp_extract(c, r"<urn:x-record:(-?\d+)>", 1).try_cast("bigint")
    return read_archives(spark, folder, keep_data=False).filter("last").select(
        number("record_id").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"),
        F.col("sha256_so_far").alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"))
