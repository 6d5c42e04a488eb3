"""Table operators: DataFrame -> DataFrame building blocks of the jobs."""

from inscribe.operators.quality import (
    filter_counts, high_count_alert, null_rate_alert, primary_key_violations, require_not_null,
    require_range, since_cutoff, within_last_days,
)
from inscribe.operators.relational import (
    dedup_by_key, derive_columns, drop_columns, keep_first, latest_first, left_join, left_join_composite,
    left_join_on, lookup, lowercase_columns, project, rename_columns,
)

__all__ = [
    "dedup_by_key", "derive_columns", "drop_columns", "filter_counts", "high_count_alert", "keep_first",
    "latest_first", "left_join", "left_join_composite", "left_join_on", "lookup", "lowercase_columns",
    "null_rate_alert", "primary_key_violations", "project", "rename_columns", "require_not_null",
    "require_range", "since_cutoff", "within_last_days",
]
