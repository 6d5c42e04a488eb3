"""Approximate, sampled and learned reports against exact answers and their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from inscribe.plans import jobs
from inscribe.plans import reports as R
from inscribe.plans.gold import gold_summary
from inscribe.plans.layers import silver_from_raw
from inscribe.sources.feeds import read_feed
from inscribe.plans.models import investigation_model


def test_approx_distinct_within_bounds(spark, sf01):
    summary = gold_summary(silver_from_raw(spark, sf01)).filter(F.col("policy_type").isNotNull())
    exact = {r[0]: r[1] for r in summary.groupBy("policy_type").agg(F.countDistinct("customer_id")).collect()}
    got = {r["policy_type"]: r["customers_estimate"] for r in R.approx_distinct_customers_by_policy_type(summary).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_quantiles_rank_error(spark, sf01):
    silver = silver_from_raw(spark, sf01)
    amounts = R.claims_with_policy(silver).filter(F.col("claim_amount").isNotNull()).select("policy_type", "claim_amount")
    groups = {}
    for r in amounts.collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in R.approx_claim_amount_quantiles(silver).collect():
        vals = sorted(groups[r["policy_type"]])
        assert r["claims"] == len(vals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            share = sum(1 for x in vals if x <= v) / len(vals)
            assert q - 0.01 - 1 / len(vals) <= share <= q + 0.01 + 1 / len(vals)


def test_outliers_match_exact_medians(spark, odd):
    silver = silver_from_raw(spark, odd)
    amounts = R.claims_with_policy(silver).filter(F.col("claim_amount").isNotNull())
    groups = {}
    for r in amounts.select("policy_type", "claim_amount").collect():
        groups.setdefault(r[0], []).append(r[1])

    def lower_median(vals):
        vals = sorted(vals)
        return vals[max(math.ceil(len(vals) / 2), 1) - 1]

    want = 0
    for vals in groups.values():
        m = lower_median(vals)
        mad = lower_median([abs(v - m) for v in vals])
        want += sum(1 for v in vals if mad > 0 and v > m + 10 * mad)
    assert R.claim_amount_outliers(silver).count() == want


def test_audit_sample_bounds_and_repeatability(spark, sf01, scratch):
    silver = silver_from_raw(spark, sf01)
    feed = read_feed(spark, sf01, "raw_claims").repartition(5)
    feed.write.option("parquet.block.size", 64 << 10).parquet(f"{scratch}/raw_claims.parquet")
    samples = []
    for size in ("128m", "40k"):  # the same files, split differently
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sorted(map(repr, R.audit_sample_claims(read_feed(spark, scratch, "raw_claims"), seed=3).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1]
    a = R.audit_sample_claims(read_feed(spark, sf01, "raw_claims"), seed=3)
    sizes = {r[0]: r[1] for r in silver["silver_claim"].groupBy("status").count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy("status").count().collect()}
    for status, n in sizes.items():
        k = kept.get(status, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_frequent_policies_cover_heavy_hitters(spark, sf01):
    silver = silver_from_raw(spark, sf01)
    n = silver["silver_claim"].count()
    exact = {r[0]: r[1] for r in silver["silver_claim"].groupBy("policy_id").count().collect()}
    got = {r[0]: r[1] for r in R.approx_frequent_claim_policies(silver).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.005 * n and abs(c - exact[p]) <= 0.001 * n for p, c in got.items())


def test_investigation_model_auc(spark, sf01, scratch):
    scored, auc = investigation_model(silver_from_raw(spark, sf01), f"{scratch}/model")
    assert auc >= 0.70
    assert scored.count() == jobs.silver_claim_job(spark, sf01).count()
    assert scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_investigation_queue_ranks(spark, odd):
    q = jobs.investigation_queue_job(spark, odd)
    ranks = sorted(r[0] for r in q.select("rank").collect())
    assert ranks == list(range(1, len(ranks) + 1))
    top = q.orderBy("rank").limit(3).collect()
    assert top[0]["claim_amount"] >= top[1]["claim_amount"] >= top[2]["claim_amount"]


def test_identity_clusters_are_components(spark, odd):
    clusters = jobs.identity_clusters_job(spark, odd).collect()
    by_cluster = {}
    for r in clusters:
        by_cluster.setdefault(r["cluster_id"], set()).add(r["customer_id"])
    for cid, members in by_cluster.items():
        assert cid == min(members) and len(members) >= 2
        assert all(r["cluster_size"] == len(by_cluster[r["cluster_id"]]) for r in clusters if r["cluster_id"] == cid)


def test_customer_portfolio_totals(spark, odd):
    from inscribe.plans.gold import gold_detail
    silver = silver_from_raw(spark, odd)
    summary, detail = gold_summary(silver), gold_detail(silver)
    got = R.customer_portfolio(summary, detail)
    assert got.count() == summary.select("customer_id").distinct().count()
    assert got.agg(F.sum("policies")).first()[0] == summary.filter("policy_id is not null").count()
    claims = detail.filter("claim_id is not null").select("customer_id", "claim_id").distinct().count()
    assert got.agg(F.sum("claims")).first()[0] == claims


def test_claim_settlement_lag_counts(spark, odd):
    silver = silver_from_raw(spark, odd)
    got = R.claim_settlement_lag(silver)
    claims = silver["silver_claim"].filter("not claim_id_generated").collect()
    by_id = {}
    for r in claims:
        by_id.setdefault(r["claim_id"], []).append(r)
    settled = 0
    for versions in by_id.values():
        dates = [v["date"] for v in versions if v["date"] is not None]
        done = [v["src_transaction_date"] for v in versions if v["status"] is not None
                and v["status"].strip(" ").lower() in ("settled", "closed") and v["src_transaction_date"] is not None]
        settled += bool(dates and done)
    assert got.agg(F.sum("settled_claims")).first()[0] == settled


def test_underwriting_score_drift_totals(spark, odd):
    silver = silver_from_raw(spark, odd)
    got = R.underwriting_score_drift(silver)
    uw = silver["silver_underwriting"]
    assert got.agg(F.sum("decisions")).first()[0] == uw.count()
    rows = got.collect()
    assert all(0 <= r["approval_share"] <= 1 and r["p25_risk_score"] <= r["p50_risk_score"] <= r["p75_risk_score"]
               for r in rows)
