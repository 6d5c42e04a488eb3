"""Jobs that write: their tables, the counts and alerts they report, the rejected rows, and streams stopped while writing."""

from __future__ import annotations

import logging
import os

from inscribe.plans import jobs
from inscribe.plans.layers import silver_from_raw
from inscribe.streaming.claims import latest_policies_from_raw, stream_claim_alerts
from inscribe.streaming.gold import stream_gold_summary_refresh


def test_silver_job_replaces_its_table_and_prints_counts(spark, odd, scratch, capsys):
    for _ in range(2):
        table = jobs.silver_underwriting_job(spark, odd, scratch)
    want = silver_from_raw(spark, odd)["silver_underwriting"].count()
    before = spark.read.parquet(f"{odd}/raw_underwriting.parquet").count()
    assert table.count() == spark.read.parquet(f"{scratch}/silver_underwriting").count() == want
    assert f"{before} rows before validation, {want} after" in capsys.readouterr().out


def test_gold_summary_is_reloaded_and_alerts_are_logged(spark, sf001, scratch, caplog):
    with caplog.at_level(logging.WARNING):
        table = jobs.gold_summary_job(spark, sf001, scratch)
    fired = {r.alert_name for r in jobs.gold_summary_alerts_job(spark, sf001).filter("fired").collect()}
    assert table.count() == spark.read.parquet(f"{scratch}/gold_summary").count() > 0
    assert fired and all(name in caplog.text for name in fired)


def test_rejected_rows_keep_their_text_but_no_clear_numbers(spark, odd, scratch):
    jobs.rejects_by_rule_job(spark, odd, scratch)
    raw = spark.read.parquet(f"{odd}/raw_underwriting.parquet")
    rejected = spark.read.parquet(f"{scratch}/silver_underwriting")
    assert rejected.select("risk_score").exceptAll(raw.select("risk_score")).isEmpty()
    customers = spark.read.parquet(f"{scratch}/silver_customer").select("aadhaar_number", "dl_number")
    clear = spark.read.parquet(f"{odd}/raw_customers.parquet").select("aadhaar_number", "dl_number")
    assert customers.count() > 0
    for name in ("aadhaar_number", "dl_number"):
        assert customers.join(clear.filter(f"length({name}) > 0"), name, "left_semi").isEmpty()
    for job in ("silver_identity", "silver_insurance_dataset"):
        documents = spark.read.parquet(f"{scratch}/{job}")
        assert documents.filter(r"""data rlike '"(aadhaar|dl)_number"\\s*:\\s*"?[0-9A-Z]'""").isEmpty()


def test_streams_start_again_after_a_stop_in_their_first_write(spark, sf001, scratch):
    for folder in ("alerts/batch=0/_temporary", "counts/batch=0/_temporary", "gold/batch=0/_temporary"):
        os.makedirs(f"{scratch}/{folder}")
    alerts = stream_claim_alerts(spark, sf001, latest_policies_from_raw(spark, sf001), scratch, f"{scratch}/progress_a")
    assert {r.customer_id for r in alerts.collect()} == {
        r.customer_id for r in jobs.high_claim_customers_job(spark, sf001).collect()}
    gold = stream_gold_summary_refresh(spark, sf001, scratch, f"{scratch}/progress_b")
    assert gold.count() == jobs.gold_summary_job(spark, sf001).count()
