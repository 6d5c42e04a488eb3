"""Personal data in texts, also where it is disguised, with positions in the source text.

Plain addresses and numbers are found by pattern.  For disguised ones a chain of
small transducers rewrites the text: look-alike letters and digits become ASCII,
invisible characters vanish, spelled digits become digits, and words for the
signs of an address (``name (at) host dot org``) become the signs.  Each rewrite
keeps, for every character that it puts out, the span of characters that it came
from, so a match in the rewritten text maps back to the source.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")  # each run of digits is tried once
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[int, int, int]  # kind, start, end


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(int("0246813579"[int(d)]) for d in even)) % 10 == 0


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    return 16 <= len(digits) <= 19 and _luhn(digits)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """``name@host.domain``, from each sign outwards, which takes linear time on any text."""
    done = 0
    while (sign := text.find("@", done)) >= 0:
        start = done + len(text[done:sign].rstrip(_LOCAL))
        host = _HOST.match(text, sign + 1)
        done = sign + 1
        if start < sign and host:
            done = host.end()
            yield start, done


def plain_spans(text: str) -> list[Span]:
    """Matches of the patterns, leftmost first and without overlap for each kind."""
    found = [(0, *span) for span in _addresses(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text)
              if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 16 and _is_card(m[0])]
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return found


#: Letters of other scripts that look like ASCII ones.
_ALIKE = dict(zip("аеорсухіјѕԁһӏАВЕКМНОРСТХІЈЅΑΒΕΖΗΙΚΜΝΟΡΤΥΧοα", "aeopcyxijsdhlABEKMHOPCTXIJSABEZHIKMNOPTYXoa", strict=True))
_DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_SPELLED = re.compile(
    r"(?i)(?<![^\W_])(?:(?:{0})(?:[\x20,.-]{{1,2}}|(?=[0-9]))|[0-9][\x20.-]?){{6,}}(?:(?:{0})(?![^\W_])|[0-9])|\bplus\x20(?=(?:{0})\b|[0-9])".format("|".join(_DIGITS)))
_WORD_OR_OTHER = re.compile(r"(?i)({})(?![a-z])[\x20,.-]*|plus\x20?|.".format("|".join(_DIGITS)), re.S)
_SIGN = r"\x20?[\[({{<]\x20?{0}\x20?[\])}}>]\x20?"
_AT = _SIGN.format("(?:at|@)") + r"|\x20at\x20|\x20@\x20"
_DOT = _SIGN.format(r"(?:dot|\.)") + r"|\x20dot\x20"
_ANY_AT = re.compile(f"(?i)@|{_AT}")
_PART = re.compile(r"(?i)[a-z0-9_%+-]*")
_DOMAIN = re.compile(rf"(?i)[a-z0-9-]+(?:(?:\.|{_DOT})[a-z0-9-]+)+")
#: The name before a sign, read backwards in the reversed text.
_NAME = re.compile(r"(?i)[a-z0-9_%+-]++(?:(?:\.|\x20?[\])}>]\x20?(?:tod|\.)\x20?[\[({<]\x20?|\x20tod\x20)[a-z0-9_%+-]++)*")
_AT_SIGN, _DOT_SIGN = re.compile(f"(?i){_AT}"), re.compile(f"(?i){_DOT}")
_DOT_IN_NUMBER = re.compile(f"(?i)(?<=[0-9])(?:{_DOT})(?=[0-9])")


class Rewritten:
    """A text with, for each character, the source span that it stands for."""

    def __init__(self, text: str):
        self.text, self.start, self.end = text, range(len(text)), range(1, len(text) + 1)

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Apply ``(start, end, new text)`` edits, in order and without overlap."""
        if not edits:
            return
        self.start, self.end = array("q", self.start), array("q", self.end)
        parts, start, end, at = [], array("q"), array("q"), 0
        for low, high, new in edits:
            parts += [self.text[at:low], new]
            start += self.start[at:low] + self.start[low:low + 1] * len(new)
            end += self.end[at:low] + self.end[high - 1:high] * len(new)
            at = high
        self.text = "".join(parts) + self.text[at:]
        self.start, self.end = start + self.start[at:], end + self.end[at:]

    def source(self, low: int, high: int) -> tuple[int, int]:
        return self.start[low], self.end[high - 1]


@cache
def _ascii(char: str) -> str:
    """What a look-alike or invisible character stands for; other characters stay."""
    if unicodedata.category(char) == "Cf":
        return ""
    plain = _ALIKE.get(char) or unicodedata.normalize("NFKC", char)
    if len(plain) == 1 and not plain.isascii() and plain.isdecimal():
        plain = str(unicodedata.decimal(plain))
    return plain if plain.isascii() and len(plain) == 1 else char


def _letters(r: Rewritten) -> None:
    odd = {c for c in set(r.text) if c > "\x7f" and _ascii(c) != c}
    if odd:
        r.replace([(m.start(), m.end(), _ascii(m[0])) for m in re.finditer(f"[{re.escape(''.join(odd))}]", r.text)])


def _digits(r: Rewritten) -> None:
    edits = []
    for run in _SPELLED.finditer(r.text):
        for m in _WORD_OR_OTHER.finditer(r.text, *run.span()):
            new = _DIGITS.get((m[1] or "").lower()) or ("+" if m[0].lower().startswith("plus") else None)
            if new:
                edits.append((*m.span(), new))
    r.replace(edits)


def _disguised(text: str) -> Iterator[tuple[int, int]]:
    """Addresses with plain or disguised signs, from each at-sign outwards, which takes linear time on any text."""
    mirror, size, at, free = text[::-1], len(text), 0, 0
    while sign := _ANY_AT.search(text, at):
        at = sign.start() + 1
        name = _NAME.match(mirror, size - sign.start(), size - free) if sign.start() > free else None
        domain = _DOMAIN.match(text, sign.end()) if name else None
        if domain:
            yield size - name.end(), domain.end()
            at, free = domain.end(), _PART.match(text, domain.end()).end()


def _signs(r: Rewritten) -> None:
    r.replace([(*m.span(), ".") for m in _DOT_IN_NUMBER.finditer(r.text)])
    edits = []
    for span in _disguised(r.text):
        match = r.text[slice(*span)]
        if "@" in match and " " not in match or not _looks_disguised(match):
            continue
        edits += sorted([(*x.span(), "@") for x in _AT_SIGN.finditer(r.text, *span)]
                        + [(*x.span(), ".") for x in _DOT_SIGN.finditer(r.text, *span)])
    r.replace(edits)


def _looks_disguised(match: str) -> bool:
    """A bare "at" is a common word, so it only counts together with a spelled or bracketed dot."""
    return bool(_DOT_SIGN.search(match) or re.search(r"(?i)[\[({<]\x20?(?:at|@)", match) or " @ " in match)


def disguised_spans(text: str) -> list[Span]:
    """Source spans of what the patterns find only after the rewrites."""
    r = Rewritten(text)
    for rewrite in (_letters, _digits, _signs):
        rewrite(r)
    if r.text == text:
        return []
    return [(kind, *r.source(low, high)) for kind, low, high in plain_spans(r.text)]


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The plain spans, and these with every disguised one that overlaps none of its kind; both sorted."""
    base = sorted(plain_spans(text))

    def is_new(span: Span) -> bool:
        """Spans of a kind don't overlap, so only the last one that starts before this one's end can touch it."""
        before = bisect_left(base, (span[0], span[2])) - 1
        return before < 0 or base[before][0] != span[0] or base[before][2] <= span[1]

    return base, sorted(base + [s for s in disguised_spans(text) if is_new(s)])


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key, base, spans``, arrays of ``(kind, start, end)``.

    Positions count code points, ends are exclusive, kinds are numbers into
    ``KINDS``.  ``base`` has what stands there openly, ``spans`` also what is
    disguised.  NULL and empty texts have no spans.
    """
    span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans]
        for batch in batches:
            found = [all_spans(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([as_rows(f[i]) for f in found], span) for i in (0, 1))],
                names=["key", "base", "spans"])

    spans = "array<struct<kind: int, start: bigint, end: bigint>>"
    return docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")).mapInArrow(
        find, f"key bigint, base {spans}, spans {spans}").withColumnRenamed("key", key)


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of the open spans of each row of ``documents``, their digest, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("bigint")
    return found.select("doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
                        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
