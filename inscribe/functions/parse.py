"""Lenient parsers for the text the feeds carry: bad input gives NULL, never an error.

All parsers use ``try_*`` built-ins guarded by a regular expression, so they
behave the same with ``spark.sql.ansi.enabled`` on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inscribe.functions._col import as_col

# Text shapes accepted by the parsers; \z, unlike $, does not match before a final line break.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ISO_TIMESTAMP_NTZ = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
INTEGER_WITH_FRACTION = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
DIGITS_AND_DOTS = r"^[0-9.]+\z"

# Spellings of the investigation flag.
FLAG_TRUE = ["Yes", "Y", "True", "1"]
FLAG_FALSE = ["No", "N", "False", "0"]


def parse_date(c: "Column | str", trim: bool = False, allow_time: bool = False) -> Column:
    """``yyyy-MM-dd`` (and, with ``allow_time``, ``yyyy-MM-dd HH:mm:ss``) with a real date, as DATE."""
    s = F.trim(as_col(c)) if trim else as_col(c)
    day = F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))
    if not allow_time:
        return day
    stamp = F.when(s.rlike(ISO_DATE_TIME), F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")))
    return F.coalesce(day, F.to_date(stamp))


def parse_source_date(c: "Column | str", trim: bool = False) -> Column:
    """Source transaction time as a DATE: ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``."""
    return parse_date(c, trim=trim, allow_time=True)


def parse_amount(c: "Column | str") -> Column:
    """Money text: trim, drop ``$`` and ``,``, read a decimal number (sign and exponent allowed)."""
    s = F.regexp_replace(F.trim(as_col(c)), r"[$,]", "")
    return F.when(s.rlike(DECIMAL_NUMBER), s.try_cast("double"))


def parse_amount_with_units(c: "Column | str") -> Column:
    """Money text with units: also drop ``/`` and ASCII letters, so ``$120/month`` is 120.

    Letters go before parsing, so an exponent is lost as well: ``2e3`` reads as 23.
    """
    s = F.regexp_replace(as_col(c), r"[$,/A-Za-z]", "")
    return F.when(s.rlike(DECIMAL_NUMBER), s.try_cast("double"))


def parse_unsigned(c: "Column | str") -> Column:
    """A score made only of digits and dots that reads as a number; no trim, no sign."""
    s = as_col(c)
    return F.when(s.rlike(DIGITS_AND_DOTS), s.try_cast("double"))


def parse_int(c: "Column | str") -> Column:
    """Integer text: trim spaces, take the integer part of a decimal; else NULL."""
    s = F.trim(as_col(c))
    whole = F.regexp_extract(s, r"^([+-]?[0-9]+)", 1)
    return F.when(s.rlike(INTEGER_WITH_FRACTION), whole.try_cast("int"))


def parse_flag(c: "Column | str") -> Column:
    """Yes/Y/True/1 -> true, No/N/False/0 -> false, anything else NULL (exact spelling)."""
    s = as_col(c)
    return F.when(s.isin(*FLAG_TRUE), F.lit(True)).when(s.isin(*FLAG_FALSE), F.lit(False))


def id_to_text(c: "Column | str", numeric: bool = False) -> Column:
    """Render an identifier as text.

    With ``numeric`` (a double or other number column) the value prints with
    all its digits through ``decimal(38,0)``, never in E-notation:
    123456789012.0 becomes ``123456789012``.
    """
    col = as_col(c)
    if numeric:
        return col.cast("decimal(38,0)").cast("string")
    return col.cast("string")


def conform_int(c: "Column | str") -> Column:
    """Declared INT: trimmed optional sign and digits within range, else NULL."""
    s = F.trim(as_col(c))
    return F.when(s.rlike(SIGNED_INTEGER), s.try_cast("int"))


def conform_long(c: "Column | str") -> Column:
    """Declared BIGINT: trimmed optional sign and digits within range, else NULL."""
    s = F.trim(as_col(c))
    return F.when(s.rlike(SIGNED_INTEGER), s.try_cast("bigint"))


def conform_date(c: "Column | str") -> Column:
    """Declared DATE: trimmed, exactly ``yyyy-MM-dd`` with a real calendar date."""
    return parse_date(c, trim=True)


def conform_timestamp_ntz(c: "Column | str") -> Column:
    """Declared TIMESTAMP (no zone): trimmed ``yyyy-MM-dd`` or with ``[ T]HH:mm:ss[.ffffff]``."""
    s = F.trim(as_col(c))
    return F.when(s.rlike(ISO_TIMESTAMP_NTZ), s.try_cast("timestamp_ntz"))
