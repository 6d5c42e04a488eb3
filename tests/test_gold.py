"""Gold tables against a brute-force plan: join every version, then deduplicate the fan-out.

The library reduces each input per join key before joining; these tests
check that it gives the same rows as the literal definition on the odd
tables (NULLs, repeats, repeated keys) and on the smallest scale.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from inscribe import schemas
from inscribe.functions.lineage import record_hash
from inscribe.functions.parse import parse_date, parse_int
from inscribe.operators.relational import keep_first
from inscribe.plans import gold
from inscribe.plans.layers import silver_from_raw


def materialise(spark, silver, folder):
    out = {}
    for name, df in silver.items():
        path = f"{folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.schema(schemas.SILVER_SCHEMAS[name]).parquet(path)
    return out


def brute_force_detail(s):
    c, i, lk = s["silver_customer"].alias("c"), s["silver_identity"].alias("i"), s["silver_relation"].alias("l")
    p, k, u = s["silver_policy"].alias("p"), s["silver_claim"].alias("k"), s["silver_underwriting"].alias("u")
    d = s["silver_insurance_dataset"].alias("d")
    rows = (
        c.join(i, F.col("c.customer_id") == F.col("i.customer_id"), "left")
        .join(lk, F.col("c.customer_id") == F.col("l.customer_id"), "left")
        .join(p, F.col("l.policy_id") == F.col("p.policy_id"), "left")
        .join(k, F.col("l.policy_id") == F.col("k.policy_id"), "left")
        .join(u, (F.col("l.policy_id") == F.col("u.policy_id")) & (F.col("c.customer_id") == F.col("u.customer_id")),
              "left")
        .join(d, F.col("c.customer_id") == F.col("d.customer_id"), "left")
        .select(
            F.col("c.customer_id").alias("customer_id"), F.col("p.policy_id").alias("policy_id"),
            F.col("k.claim_id").alias("claim_id"), "c.name", "c.dob", "i.masked_dl_number", "i.masked_aadhaar_number",
            "p.policy_type", "p.premium", "p.coverage_amount", F.col("p.status").alias("policy_status"), "c.age",
            "c.door_no", "c.street", "c.city", "c.state", "c.country", "d.credit_score",
            F.col("l.start_date").alias("policy_start_date"), F.col("l.end_date").alias("policy_end_date"),
            F.col("l.status").alias("relation_status"), F.col("u.risk_score").alias("underwriting_risk_score"),
            "u.approval_status", "d.risk_profile", "d.claims_history", "k.investigation_required", "k.claim_amount",
            F.col("k.date").alias("claim_date"), F.col("k.status").alias("claim_status"),
            F.col("d.src_transaction_date").alias("src_transaction_date"),
            F.col("l.src_transaction_date").alias("_link_src"))
    )
    cols = [f.name for f in schemas.GOLD_DETAIL.fields if f.name not in schemas.LINEAGE_COLUMNS]
    order = [F.col("_link_src").desc_nulls_last()] + [F.col(x).asc_nulls_last() for x in cols]
    best = keep_first(rows, gold.DETAIL_KEY, order)
    return best.withColumn("record_hash_id", record_hash(gold.DETAIL_KEY)).select(*cols, "record_hash_id")


def brute_force_summary(s):
    r = gold.summary_inputs(s)
    c, i, lk = r["customers"].alias("c"), r["identity"].alias("i"), r["links"].alias("l")
    p, u, d = r["policies"].alias("p"), r["underwriting"].alias("u"), r["dataset"].alias("d")
    rows = (
        c.join(i, F.col("c.customer_id") == F.col("i.customer_id"), "left")
        .join(lk, F.col("c.customer_id") == F.col("l.customer_id"), "left")
        .join(p, F.col("l.policy_id") == F.col("p.policy_id"), "left")
        .join(u, (F.col("c.customer_id") == F.col("u.customer_id")) & (F.col("p.policy_id") == F.col("u.policy_id")),
              "left")
        .join(d, F.col("c.customer_id") == F.col("d.customer_id"), "left")
        .select(
            F.col("c.customer_id").alias("customer_id"), F.col("p.policy_id").alias("policy_id"),
            F.col("c.name").alias("customer_name"), parse_date(F.col("c.dob")).alias("dob"),
            F.when(parse_int(F.col("c.age")) > 0, parse_int(F.col("c.age"))).otherwise(0).alias("age"),
            "c.city", "c.state", "c.country",
            F.coalesce(parse_int(F.col("c.credit_score")), F.lit(650)).alias("credit_score"), "c.risk_profile",
            F.when(parse_int(F.col("c.claims_history")) < 0, 0).otherwise(parse_int(F.col("c.claims_history")))
            .alias("claims_history"),
            "l.start_date", "l.end_date", F.datediff("l.end_date", "l.start_date").alias("policy_duration"),
            F.col("l.status").alias("policy_status"), "p.policy_type", "p.premium", "p.coverage_amount",
            F.when(F.col("u.risk_score") >= 0, F.col("u.risk_score")).alias("risk_score"), "u.approval_status",
            F.col("d.credit_score").alias("ds_credit_score"), F.col("d.risk_profile").alias("ds_risk_profile"),
            F.col("d.claims_history").alias("ds_claims_history"),
            F.col("i.aadhaar_prefix_mask").alias("masked_aadhaar"), F.col("i.dl_prefix_mask").alias("masked_dl"))
    )
    cols = [f.name for f in schemas.GOLD_SUMMARY.fields if f.name not in schemas.LINEAGE_COLUMNS]
    best = keep_first(rows, gold.SUMMARY_KEY, [F.col(x).asc_nulls_last() for x in cols])
    return best.withColumn("record_hash_id", record_hash(gold.SUMMARY_KEY, ":")).select(*cols, "record_hash_id")


def assert_same_rows(got, want):
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_gold_matches_brute_force(spark, scratch, scale):
    import os
    silver = materialise(spark, silver_from_raw(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)), scratch)
    detail = gold.gold_detail(silver).drop("record_uuid", "ingested_at")
    assert_same_rows(detail, brute_force_detail(silver))
    assert detail.groupBy(*gold.DETAIL_KEY).count().filter("count > 1").count() == 0
    summary = gold.gold_summary(silver).drop("record_uuid", "ingested_at")
    assert_same_rows(summary, brute_force_summary(silver))


def test_alerts_from_written_summary_match(spark, scratch, odd):
    import os
    silver = materialise(spark, silver_from_raw(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")), scratch)
    gold.gold_summary(silver).write.mode("overwrite").parquet(f"{scratch}/gold_summary")
    written = spark.read.schema(schemas.GOLD_SUMMARY).parquet(f"{scratch}/gold_summary")
    direct = sorted(map(tuple, gold.gold_summary_alerts(silver).collect()))
    from_written = sorted(map(tuple, gold.gold_summary_alerts(silver, summary=written).collect()))
    assert direct == from_written
