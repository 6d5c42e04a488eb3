"""Streams fed in several files, with a stop and restart between them, must equal the batch jobs."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from inscribe import schemas
from inscribe.plans import jobs
from inscribe.plans.layers import silver_from_raw
from inscribe.streaming.claims import (
    latest_policies_from_raw, stream_claim_alerts, stream_land_claims, stream_silver_claims,
)
from inscribe.streaming.gold import stream_gold_summary_refresh
from inscribe.streaming.monitor import stream_customer_null_monitor
from inscribe.streaming.relation import stream_silver_relation

PARTS = 3


def split_feed(raw_dir, feed, dest, parts=PARTS, reverse_by=None):
    """Write ``feed`` as ``parts`` files; with ``reverse_by`` the latest values come first."""
    table = pq.read_table(os.path.join(raw_dir, f"{feed}.parquet"))
    if reverse_by:
        table = table.take(pc.sort_indices(table, sort_keys=[(reverse_by, "descending")]))
    n = table.num_rows
    step = -(-n // parts)
    files = []
    for i in range(parts):
        path = os.path.join(dest, f"{feed}-{i:03d}.parquet")
        files.append((path, table.slice(i * step, step)))
    return files


def arrive(files, upto):
    for path, t in files[:upto]:
        if not os.path.exists(path):
            pq.write_table(t, path)


@pytest.fixture()
def source(scratch, odd):
    src = os.path.join(scratch, "incoming")
    os.makedirs(src)
    return src


def test_claims_streams_restart(spark, scratch, odd, source):
    files = split_feed(odd, "raw_claims", source)
    arrive(files, 2)
    kw = dict(pattern="raw_claims-*.parquet", max_files_per_trigger=1)
    stream_land_claims(spark, source, f"{scratch}/bronze", f"{scratch}/ck_land", **kw)
    stream_silver_claims(spark, source, f"{scratch}/silver", f"{scratch}/ck_silver", **kw)
    arrive(files, PARTS)
    bronze = stream_land_claims(spark, source, f"{scratch}/bronze", f"{scratch}/ck_land", **kw)
    silver = stream_silver_claims(spark, source, f"{scratch}/silver", f"{scratch}/ck_silver", **kw)
    raw = spark.read.parquet(os.path.join(odd, "raw_claims.parquet")).drop("received_at")
    assert bronze.drop("received_at").exceptAll(raw).count() == 0
    assert raw.exceptAll(bronze.drop("received_at")).count() == 0
    assert bronze.filter(F.col("received_at").isNull()).count() == 0
    cols = ["claim_id_generated", "policy_id", "claim_amount", "date", "status", "investigation_required",
            "src_transaction_date"]
    batch = jobs.silver_claim_job(spark, odd).select(*cols)
    assert silver.select(*cols).exceptAll(batch).count() == 0 and batch.exceptAll(silver.select(*cols)).count() == 0


def test_relation_stream_out_of_order(spark, scratch, odd, source):
    files = split_feed(odd, "raw_customer_policy_relation", source, reverse_by="src_transaction_date")
    kw = dict(pattern="raw_customer_policy_relation-*.parquet", max_files_per_trigger=1)
    arrive(files, 1)
    stream_silver_relation(spark, source, f"{scratch}/links", f"{scratch}/ck", **kw)
    arrive(files, PARTS)
    got = stream_silver_relation(spark, source, f"{scratch}/links", f"{scratch}/ck", **kw)
    cols = ["customer_id", "policy_id", "start_date", "end_date", "status", "src_transaction_date", "record_hash_id"]
    want = jobs.silver_relation_job(spark, odd).select(*cols)
    assert got.count() == want.count()
    assert got.select(*cols).exceptAll(want).count() == 0


def test_claim_alerts_and_null_monitor(spark, scratch, odd, source):
    claims = split_feed(odd, "raw_claims", source)
    customers = split_feed(odd, "raw_customers", source)
    arrive(claims, PARTS)
    arrive(customers, PARTS)
    alerts = stream_claim_alerts(spark, source, latest_policies_from_raw(spark, odd), f"{scratch}/alerts",
                                 f"{scratch}/ck_alerts", pattern="raw_claims-*.parquet", max_files_per_trigger=1)
    want = jobs.high_claim_customers_job(spark, odd).select("customer_id", "claim_count")
    assert alerts.select("customer_id", "claim_count").exceptAll(want).count() == 0
    assert want.exceptAll(alerts.select("customer_id", "claim_count")).count() == 0
    assert alerts.filter(F.col("first_alert_batch_claims") <= 3).count() == 0
    monitor = stream_customer_null_monitor(spark, source, f"{scratch}/days", f"{scratch}/ck_days",
                                           pattern="raw_customers-*.parquet", max_files_per_trigger=1)
    raw = spark.read.parquet(os.path.join(odd, "raw_customers.parquet")).filter("received_at is not null")
    assert monitor.agg(F.sum("rows")).first()[0] == raw.count()
    assert monitor.agg(F.sum("null_scores")).first()[0] == raw.filter("credit_score is null").count()


def test_gold_summary_stream_incremental(spark, scratch, odd, source):
    feeds = ["raw_customers", "raw_customer_identity", "raw_policies", "raw_customer_policy_relation",
             "raw_underwriting", "raw_insurance_dataset"]
    files = {f: split_feed(odd, f, source) for f in feeds}
    patterns = {f: f"{f}-*.parquet" for f in feeds}
    for f in feeds:
        arrive(files[f], 1)
    stream_gold_summary_refresh(spark, source, f"{scratch}/out", f"{scratch}/ck", patterns, max_files_per_trigger=1)
    for f in feeds:
        arrive(files[f], PARTS)
    got = stream_gold_summary_refresh(spark, source, f"{scratch}/out", f"{scratch}/ck", patterns,
                                      max_files_per_trigger=1)
    from inscribe.plans.gold import gold_summary
    want = gold_summary(silver_from_raw(spark, odd)).select(*got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def as_folder(raw_dir, feed, dest):
    """The feed's table as a folder of several files."""
    os.makedirs(os.path.join(dest, f"{feed}.parquet"))
    arrive(split_feed(raw_dir, feed, os.path.join(dest, f"{feed}.parquet")), PARTS)


def test_claim_alerts_from_a_folder_of_files(spark, scratch, odd):
    for feed in schemas.ALL_FEEDS:
        as_folder(odd, feed, scratch)
    want = {(r.customer_id, r.claim_count) for r in jobs.high_claim_customers_job(spark, odd).collect()}
    assert want
    assert {(r.customer_id, r.claim_count) for r in jobs.stream_claim_alerts_job(spark, scratch).collect()} == want
    assert jobs.stream_land_claims_job(spark, scratch).count() == jobs.stream_land_claims_job(spark, odd).count() > 0


def test_null_monitor_from_a_folder_of_files(spark, scratch, odd):
    as_folder(odd, "raw_customers", scratch)
    want = {tuple(r) for r in jobs.stream_customer_null_monitor_job(spark, odd).collect()}
    assert want
    assert {tuple(r) for r in jobs.stream_customer_null_monitor_job(spark, scratch).collect()} == want


def test_relation_stream_from_a_folder_of_files(spark, scratch, odd):
    as_folder(odd, "raw_customer_policy_relation", scratch)
    want = {tuple(r) for r in jobs.stream_silver_relation_job(spark, odd).collect()}
    assert want
    assert {tuple(r) for r in jobs.stream_silver_relation_job(spark, scratch).collect()} == want
