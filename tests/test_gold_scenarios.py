"""Gold tables on hand-built silver rows, one case per join or deduplication trap."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from inscribe import schemas
from inscribe.plans import gold
from inscribe.plans.gold import gold_detail, gold_summary

D = dt.date


def frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def silver(spark, customers=(), identity=(), links=(), policies=(), claims=(), underwriting=(), dataset=()):
    return {
        "silver_customer": frame(spark, schemas.SILVER_CUSTOMER, customers),
        "silver_identity": frame(spark, schemas.SILVER_IDENTITY, identity),
        "silver_relation": frame(spark, schemas.SILVER_RELATION, links),
        "silver_policy": frame(spark, schemas.SILVER_POLICY, policies),
        "silver_claim": frame(spark, schemas.SILVER_CLAIM, claims),
        "silver_underwriting": frame(spark, schemas.SILVER_UNDERWRITING, underwriting),
        "silver_insurance_dataset": frame(spark, schemas.SILVER_DATASET, dataset),
    }


# Made-up customers, policies and claims for the cases below.
C1 = {"customer_id": "C1", "name": "Asha Rao", "age": "40", "credit_score": "700", "claims_history": "1",
      "src_transaction_date": D(2024, 5, 1)}


def test_customer_without_links(spark):
    s = silver(spark, customers=[C1])
    d, g = gold_detail(s).collect(), gold_summary(s).collect()
    assert len(d) == 1 and d[0]["policy_id"] is None and d[0]["claim_id"] is None
    assert len(g) == 1 and g[0]["policy_id"] is None


def test_policy_with_three_claims(spark):
    s = silver(spark, customers=[C1],
               links=[{"customer_id": "C1", "policy_id": "P1", "start_date": D(2024, 1, 1),
                       "src_transaction_date": D(2024, 1, 2), "status": "LAPSED"}],
               policies=[{"policy_id": "P1", "customer_id": "C1", "policy_type": "Motor", "status": "Active"}],
               claims=[{"claim_id": f"K{i}", "policy_id": "P1", "claim_amount": 10.0 * i} for i in range(3)])
    d, g = gold_detail(s).collect(), gold_summary(s).collect()
    assert len(d) == 3 and {r["claim_id"] for r in d} == {"K0", "K1", "K2"}
    assert all(r["policy_status"] == "Active" for r in d)
    assert len(g) == 1 and g[0]["policy_status"] == "LAPSED"


def test_link_to_missing_policy(spark):
    s = silver(spark, customers=[C1],
               links=[{"customer_id": "C1", "policy_id": "PX", "start_date": D(2024, 1, 1),
                       "src_transaction_date": D(2024, 1, 2)}],
               claims=[{"claim_id": "K9", "policy_id": "PX", "claim_amount": 5.0}],
               underwriting=[{"customer_id": "C1", "policy_id": "PX", "risk_score": 40.0, "approval_status": "Approved"}])
    d, g = gold_detail(s).collect(), gold_summary(s).collect()
    assert len(d) == 1 and d[0]["policy_id"] is None and d[0]["claim_id"] == "K9"
    assert d[0]["underwriting_risk_score"] == 40.0
    assert len(g) == 1 and g[0]["policy_id"] is None and g[0]["risk_score"] is None


def test_two_missing_policies_without_claims_collapse(spark):
    s = silver(spark, customers=[C1], links=[
        {"customer_id": "C1", "policy_id": p, "start_date": D(2024, 1, 1), "src_transaction_date": D(2024, 1, d)}
        for p, d in (("PX", 2), ("PY", 3))])
    assert gold_detail(s).count() == 1 and gold_summary(s).count() == 1


def test_latest_link_wins(spark):
    links = [{"customer_id": "C1", "policy_id": "P1", "start_date": D(2024, 1, 1), "src_transaction_date": D(2024, 1, 2),
              "status": "ACTIVE"},
             {"customer_id": "C1", "policy_id": "P1", "start_date": D(2024, 6, 1), "src_transaction_date": D(2024, 6, 2),
              "status": "RENEWED"}]
    s = silver(spark, customers=[C1], links=links,
               policies=[{"policy_id": "P1", "customer_id": "C1", "policy_type": "Home"}],
               claims=[{"claim_id": "K1", "policy_id": "P1"}])
    d, g = gold_detail(s).collect(), gold_summary(s).collect()
    assert len(d) == 1 and d[0]["relation_status"] == "RENEWED" and d[0]["policy_start_date"] == D(2024, 6, 1)
    assert len(g) == 1 and g[0]["policy_status"] == "RENEWED"


def test_unlinked_policy_and_claim_are_absent(spark):
    s = silver(spark, customers=[C1], policies=[{"policy_id": "P7", "customer_id": "C1", "policy_type": "Crop"}],
               claims=[{"claim_id": "K7", "policy_id": "P7"}])
    assert [r["policy_id"] for r in gold_detail(s).collect()] == [None]
    assert [r["policy_id"] for r in gold_summary(s).collect()] == [None]


def test_repairs_in_summary_only(spark):
    odd = dict(C1, credit_score=None, age="-1", claims_history="-2")
    s = silver(spark, customers=[odd],
               dataset=[{"id": 1, "customer_id": "C1", "credit_score": 640, "claims_history": 3, "risk_profile": "Low"}])
    d, g = gold_detail(s).first(), gold_summary(s).first()
    assert d["age"] == "-1" and d["credit_score"] == 640 and d["claims_history"] == 3
    assert (g["credit_score"], g["age"], g["claims_history"]) == (650, 0, 0)
    assert (g["ds_credit_score"], g["ds_claims_history"]) == (640, 3)


def test_claims_of_a_large_policy_are_dealt_to_several_tasks(spark):
    """All of them and each customer without a link are there once."""
    claims = spark.range(400).selectExpr("'P1' AS link_policy_id", "concat('C', id) AS claim_id")
    linked = spark.createDataFrame([("A", "P1"), ("B", "P1"), ("C", "P2"), ("D", None)], "customer_id string, link_policy_id string")
    silver_claims = claims.withColumnRenamed("link_policy_id", "policy_id")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = gold._attach_claims(linked, claims, {"silver_claim": silver_claims}, per_slice=20).select(
            "customer_id", "claim_id", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = {(c, f"C{i}") for c in "AB" for i in range(400)} | {("C", None), ("D", None)}
    assert len(rows) == len(want) and {(r.customer_id, r.claim_id) for r in rows} == want
    assert len({r.task for r in rows if r.customer_id == "A"}) > 2
