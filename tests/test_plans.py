"""Physical plans: filters and column pruning reach the scans; no row-at-a-time Python or all-pairs joins."""

from __future__ import annotations

import pytest

from inscribe.plans import gold, jobs
from inscribe.plans.layers import silver_from_raw
from inscribe.plans.silver import STAGES

PLAIN = [
    "validation_counts_job", "null_rate_report_job", "high_claim_customers_job",
    "orphan_claims_job", "referential_integrity_report_job", "exact_duplicate_report_job", "profile_conflicts_job",
    "negative_duration_links_job", "unparsable_amounts_job", "unparsable_dates_job", "flag_spelling_report_job",
    "shared_identity_numbers_job", "policy_owner_mismatch_job", "top_fanout_customers_job",
    "top_claimed_policies_job", "claim_totals_by_policy_type_job", "approval_by_risk_profile_job",
    "monthly_claims_job", "late_arrival_report_job", "feed_coverage_job", "approx_claim_amount_quantiles_job",
    "approx_distinct_customers_by_policy_type_job", "claim_amount_outliers_job", "premium_by_policy_type_job",
    "primary_key_violations_job", "conform_raw_customers_job", "mask_keep_ends_identity_job",
    "claims_outside_cover_job", "loss_ratio_by_policy_type_job", "claims_by_risk_score_job",
    "claim_development_triangle_job", "claim_reopen_report_job",
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN)
def test_no_python_rows_or_all_pairs(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_no_python_rows_or_all_pairs_in_the_layers(spark, sf001):
    silver = silver_from_raw(spark, sf001)
    tables = [silver[name] for name in STAGES] + [
        build(silver) for build in (gold.gold_detail, gold.gold_summary, gold.gold_summary_alerts)]
    for plan in map(plan_of, tables):
        assert not [node for node in FORBIDDEN if node in plan]


def test_filter_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(silver_from_raw(spark, sf001)["silver_claim"])
    assert "PushedFilters: [IsNotNull(policy_id)]" in plan
    flags = plan_of(jobs.flag_spelling_report_job(spark, sf001))
    assert "ReadSchema: struct<investigation_required:string>" in flags
    counts = plan_of(jobs.top_claimed_policies_job(spark, sf001))
    assert "ReadSchema: struct<policy_id:string>" in counts


def test_ordered_dedup_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(silver_from_raw(spark, sf001)["silver_relation"])
    assert "WindowGroupLimit" in plan


def test_identity_links_and_name_matches_start_from_written_rows(spark, sf001, monkeypatch):
    """Joins with the union of the feeds would parse these again, and read all of them in a few tasks."""
    class Seen(Exception):
        pass

    def look(links, *args, **kwargs):
        raise Seen(plan_of(links))

    monkeypatch.setattr("inscribe.operators.graph.connected_components", look)
    monkeypatch.setattr("inscribe.plans.matching.linked_components", look)
    for job in (jobs.identity_clusters_job, jobs.fuzzy_customer_matches_job):
        with pytest.raises(Seen) as plan:
            job(spark, sf001)
        assert "raw_customers" not in str(plan.value) and "from_json" not in str(plan.value)
