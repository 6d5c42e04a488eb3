"""Masking of identity numbers.

Plain SHA-256 of a 12-digit number can be reversed by hashing all 10^12
candidates, so ``mask_hash`` is pseudonymisation, not anonymisation; use
``salted_token`` with a secret where that matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inscribe.functions._col import as_col


def mask_hash(c: "Column | str") -> Column:
    """Lowercase hex SHA-256 of the text as given (no trim); NULL stays NULL."""
    return F.sha2(as_col(c).cast("string"), 256)


def mask_hash_keep_suffix(c: "Column | str", keep: int = 2) -> Column:
    """Trim, hash all but the last ``keep`` characters and append those in clear."""
    t = F.trim(as_col(c))
    head_len = F.greatest(F.length(t) - F.lit(keep), F.lit(0))
    head = F.substring(t, F.lit(1), head_len)
    tail = F.substring(t, F.greatest(F.length(t) - F.lit(keep - 1), F.lit(1)), F.lit(keep))
    return F.concat(F.sha2(head, 256), tail)


def mask_keep_prefix(c: "Column | str", keep: int, stars: int) -> Column:
    """First ``keep`` characters, then a fixed run of ``stars`` asterisks (length ignored)."""
    return F.concat(F.substring(as_col(c), 1, keep), F.lit("*" * stars))


def mask_keep_ends(c: "Column | str", fill: str, min_len: int | None = None, exact_len: int | None = None) -> Column:
    """First two and last two characters around ``fill`` when the length qualifies, else unchanged.

    ``exact_len`` masks only texts of exactly that length (Aadhaar: 12);
    ``min_len`` masks texts longer than it (driving licence: longer than 4).
    """
    s = as_col(c)
    n = F.length(s)
    qualifies = (n == exact_len) if exact_len is not None else (n > F.lit(min_len))
    masked = F.concat(F.substring(s, 1, 2), F.lit(fill), F.substring(s, n - 1, 2))
    return F.when(qualifies, masked).otherwise(s)


def star_identity_fields(document: "Column | str") -> Column:
    """JSON text, whole or broken, with the values of its identity-number fields replaced by stars."""
    return F.regexp_replace(
        as_col(document), r'("(?:aadhaar_number|dl_number)"\s*:\s*)(?!null)("(?:[^"\\]|\\.)*+"?|[^,}\s]+)', '$1"***"')


def salted_token(c: "Column | str", salt: str, digits: int | None = None) -> Column:
    """Keyed token of a number: SHA-256 of ``salt:number`` with spaces removed.

    With ``digits`` the number must be exactly that many digits, otherwise any
    non-empty run of digits qualifies; other text gives NULL.
    """
    d = F.regexp_replace(as_col(c), " ", "")
    shape = rf"^[0-9]{{{digits}}}\z" if digits else r"^[0-9]+\z"
    return F.when(d.rlike(shape), F.sha2(F.concat(F.lit(f"{salt}:"), d), 256))
