"""Structured Streaming versions of the landing, silver, alert and gold jobs.

Every stream keeps its progress (and any aggregation state) in a checkpoint
folder, so a stop at any point followed by a restart neither loses nor
repeats rows.  File sinks commit each micro-batch through their own log;
``foreachBatch`` sinks overwrite a per-table or per-batch folder, which makes
a replayed batch idempotent.
"""
