"""JSON documents to text columns.

Field values come out as text: a JSON string decoded, a JSON number as written
in the document, JSON null or a missing key as NULL.  Spark's JSON reader
re-renders decimal numbers (``41.70`` becomes ``41.7``), so for number tokens
with a fraction or exponent the written text is taken from the document.

``parse_json_fields`` parses each document once, in its own projection, and
derives every field from the parsed struct; building one ``from_json`` per
field would parse the same document once per field.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inscribe.functions._col import as_col


def json_valid_object(data: "Column | str") -> Column:
    """True when the text is one complete JSON object (not null, an array or truncated)."""
    d = as_col(data)
    # Only one complete value is right both as a list's only element and as a field followed by another.
    alone = F.json_array_length(F.concat(F.lit("["), d, F.lit("]"))) == 1
    closed = F.get_json_object(F.concat(F.lit('{"document":'), d, F.lit(',"end":1}')), "$.end") == "1"
    return F.coalesce(d.rlike(r"^\s*\{") & alone & closed, F.lit(False))


#: An object or array that holds no other one; text in quotes is passed over whole.
_INNERMOST = r'[{\[](?:[^{}\[\]"]++|"(?:[^"\\]++|\\.)*+")*+[}\]]'
_DEPTH = 5  # levels of nesting below the document that number texts are told apart in


def _top_level(text: Column) -> Column:
    """The document's own fields: nested objects and arrays become null, the innermost first."""
    fields = F.regexp_replace(text, r"^\s*\{|\}\s*$", "")
    for _ in range(_DEPTH):
        fields = F.regexp_replace(fields, _INNERMOST, "null")
    return fields


def _field_value(doc: Column, text: Column, field: str) -> Column:
    parsed = doc.getField(field)
    numbers = F.regexp_extract_all(text, F.lit('"' + re.escape(field) + r'"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    # A repeated field may have several: take the text that reads as the parsed number.
    written = F.get(F.filter(numbers, lambda n: n.try_cast("double") == parsed.try_cast("double")), F.lit(0))
    rendered_decimal = parsed.rlike(r"^-?[0-9]+(\.[0-9]+)?E-?[0-9]+$|^-?[0-9]+\.[0-9]+$")
    return F.when(rendered_decimal, F.coalesce(written, parsed)).otherwise(parsed)


def json_text_fields(data: "Column | str", fields: list[str]) -> dict[str, Column]:
    """Column expressions for top-level ``fields`` (NULL for invalid documents).

    Convenient inside a ``select`` over few rows; for tables prefer
    ``parse_json_fields``, which parses each document only once.
    """
    d = as_col(data)
    schema = T.StructType([T.StructField(f, T.StringType(), True) for f in fields])
    doc = F.from_json(d, schema)
    valid = json_valid_object(d)
    return {f: F.when(valid, _field_value(doc, _top_level(d), f)) for f in fields}


def parse_json_fields(df: DataFrame, fields: list[str], data_col: str = "data", keep: list[str] | None = None,
                      valid_col: str | None = "valid_document") -> DataFrame:
    """``keep`` columns, one text column per top-level field and a validity flag, parsing each document once."""
    keep = [c for c in (keep if keep is not None else df.columns) if c != data_col]
    schema = T.StructType([T.StructField(f, T.StringType(), True) for f in fields])
    staged = df.select(*keep, F.col(data_col).alias("_json"), F.from_json(F.col(data_col), schema).alias("_doc"))
    staged = staged.withColumns({
        "_valid": json_valid_object(F.col("_json")),
        "_own": F.when(F.col("_json").rlike(r"\{[^{\[]*[{\[]"), _top_level(F.col("_json"))).otherwise(F.col("_json"))})
    cols = [F.when(F.col("_valid"), _field_value(F.col("_doc"), F.col("_own"), f)).alias(f) for f in fields]
    if valid_col:
        cols.append(F.col("_valid").alias(valid_col))
    return staged.select(*keep, *cols)
