"""Run parameters shared by the jobs.

Every job takes these as arguments; the values here are the defaults of the
nightly batch (its cut-off time and the business cut-offs of each feed).
"""

from __future__ import annotations

import datetime as _dt

# Processing time stamped on landed and cleaned rows by the scheduled batch.
DEFAULT_AS_OF = _dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)

# Source-date cut-offs: live for customers and links, optional for claims and policies.
CUSTOMER_CUTOFF = _dt.date(2020, 1, 1)
RELATION_CUTOFF = _dt.date(2024, 1, 1)
CLAIM_CUTOFF = _dt.date(2024, 1, 1)
POLICY_CUTOFF = _dt.date(2000, 1, 1)

# Rolling window of the dataset feed's optional freshness filter, in days.
DATASET_RECENT_DAYS = 3

# Gold summary repairs and alerts.
DEFAULT_CREDIT_SCORE = 650
CREDIT_SCORE_NULL_RATE_THRESHOLD = 0.05
HIGH_CLAIM_LIMIT = 3

# Credit-score range accepted for dataset profiles.
CREDIT_SCORE_MIN = 300
CREDIT_SCORE_MAX = 900


def as_timestamp(value) -> _dt.datetime:
    """Normalise an as-of value (datetime, date or ISO text) to an aware UTC datetime."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)
