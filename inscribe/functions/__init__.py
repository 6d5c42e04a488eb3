"""Column functions: each takes and returns a ``Column`` built from Spark built-ins.

They stay inside whole-stage code generation (no Python UDF), and NULL in
gives NULL out unless a function says otherwise.
"""

from inscribe.functions.json import json_text_fields, json_valid_object, parse_json_fields
from inscribe.functions.lineage import audit_timestamp, record_hash, record_uuid
from inscribe.functions.parse import (
    conform_date, conform_int, conform_long, conform_timestamp_ntz, id_to_text, parse_amount,
    parse_amount_with_units, parse_date, parse_flag, parse_int, parse_source_date, parse_unsigned,
)
from inscribe.functions.privacy import (
    mask_hash, mask_hash_keep_suffix, mask_keep_ends, mask_keep_prefix, salted_token,
)
from inscribe.functions.text import title_text, trim_text, upper_text

__all__ = [
    "audit_timestamp", "conform_date", "conform_int", "conform_long", "conform_timestamp_ntz",
     "id_to_text", "json_text_fields",
    "json_valid_object", "parse_json_fields", "mask_hash", "mask_hash_keep_suffix", "mask_keep_ends", "mask_keep_prefix",
    "parse_amount", "parse_amount_with_units", "parse_date", "parse_flag", "parse_int",
    "parse_source_date", "parse_unsigned", "record_hash", "record_uuid", "salted_token",
    "title_text", "trim_text", "upper_text",
]
