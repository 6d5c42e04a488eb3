"""Entry points: one function per job or report, taking ``(spark, raw_dir)``.

``raw_dir`` is a folder holding the seven raw feeds as ``<feed>.parquet``.
Each function reads only the feeds it needs, with their declared schemas, and
returns a lazy DataFrame.  Jobs that must write (landing, exports, state
tables) write under a fresh run folder inside the session's
``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inscribe import config, schemas
from inscribe.plans import book
from inscribe.plans import bronze as B
from inscribe.plans import cover as C
from inscribe.plans import gold as G
from inscribe.plans import history as H
from inscribe.plans import identity as ID
from inscribe.plans import reports as R
from inscribe.plans.layers import silver_from_raw, stage_from_raw
from inscribe.plans.silver import STAGES
from inscribe.session import run_folder
from inscribe.sources.feeds import conform_schema, read_feed
from inscribe.sources.files import write_overwrite

AS_OF = config.DEFAULT_AS_OF


def _feeds(spark: SparkSession, raw_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_feed(spark, raw_dir, n) for n in names}


# --- landing and silver -------------------------------------------------------

def land_bronze_job(spark: SparkSession, raw_dir: str, bronze_dir: str | None = None, as_of=AS_OF) -> DataFrame:
    """Land the seven feeds into bronze (replacing the tables) and count the rows landed."""
    return B.land_all(spark, raw_dir, bronze_dir or run_folder(spark, "bronze"), as_of)


def _replaced(spark: SparkSession, df: DataFrame, folder: str | None, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` of ``folder`` (default: a fresh one), replacing its content, and read it back."""
    path = f"{(folder or run_folder(spark, name)).rstrip('/')}/{name}"
    write_overwrite(df, path)
    return spark.read.schema(df.schema).parquet(path)


def _silver_table(spark: SparkSession, raw_dir: str, name: str, silver_dir: str | None) -> DataFrame:
    return _replaced(spark, silver_from_raw(spark, raw_dir, AS_OF)[name], silver_dir, name)


def silver_customer_job(spark: SparkSession, raw_dir: str, silver_dir: str | None = None) -> DataFrame:
    return _silver_table(spark, raw_dir, "silver_customer", silver_dir)


def silver_identity_job(spark: SparkSession, raw_dir: str, silver_dir: str | None = None) -> DataFrame:
    return _silver_table(spark, raw_dir, "silver_identity", silver_dir)


def silver_policy_job(spark: SparkSession, raw_dir: str, silver_dir: str | None = None) -> DataFrame:
    return _silver_table(spark, raw_dir, "silver_policy", silver_dir)


def silver_relation_job(spark: SparkSession, raw_dir: str, silver_dir: str | None = None) -> DataFrame:
    return _silver_table(spark, raw_dir, "silver_relation", silver_dir)


def silver_claim_job(spark: SparkSession, raw_dir: str, silver_dir: str | None = None) -> DataFrame:
    return _silver_table(spark, raw_dir, "silver_claim", silver_dir)


def silver_underwriting_job(spark: SparkSession, raw_dir: str, silver_dir: str | None = None) -> DataFrame:
    """Silver underwriting; prints how many rows there were before and after validation."""
    table = _silver_table(spark, raw_dir, "silver_underwriting", silver_dir)
    read = read_feed(spark, raw_dir, "raw_underwriting").count()
    print(f"silver_underwriting: {read} rows before validation, {table.count()} after")
    return table


def silver_insurance_dataset_job(spark: SparkSession, raw_dir: str, silver_dir: str | None = None) -> DataFrame:
    return _silver_table(spark, raw_dir, "silver_insurance_dataset", silver_dir)


# --- gold ---------------------------------------------------------------------

def gold_detail_job(spark: SparkSession, raw_dir: str, gold_dir: str | None = None) -> DataFrame:
    """The gold detail table, created if missing, with its content replaced."""
    return _replaced(spark, G.gold_detail(silver_from_raw(spark, raw_dir, AS_OF), AS_OF), gold_dir, "gold_detail")


def gold_summary_job(spark: SparkSession, raw_dir: str, gold_dir: str | None = None) -> DataFrame:
    """The gold summary table, emptied and reloaded; logs the data-quality alerts that fire."""
    silver = silver_from_raw(spark, raw_dir, AS_OF)
    table = _replaced(spark, G.gold_summary(silver, AS_OF), gold_dir, "gold_summary")
    G.report_alerts(G.gold_summary_alerts(silver, AS_OF, summary=table))
    return table


def gold_summary_alerts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The two data-quality alerts; those that fire are logged as warnings."""
    alerts = _replaced(spark, G.gold_summary_alerts(silver_from_raw(spark, raw_dir, AS_OF), AS_OF), None, "alerts")
    G.report_alerts(alerts)
    return alerts


def _gold_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return G.gold_summary(silver_from_raw(spark, raw_dir, AS_OF), AS_OF)


# --- declared types and documents ---------------------------------------------

def _conform(spark, raw_dir, feed):
    return conform_schema(read_feed(spark, raw_dir, feed), schemas.DECLARED_RAW[feed])


def conform_raw_customers_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _conform(spark, raw_dir, "raw_customers")


def conform_raw_policies_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _conform(spark, raw_dir, "raw_policies")


def conform_raw_claims_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _conform(spark, raw_dir, "raw_claims")


def conform_raw_relation_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _conform(spark, raw_dir, "raw_customer_policy_relation")


def conform_raw_underwriting_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _conform(spark, raw_dir, "raw_underwriting")


def _flatten_with_quarantine(spark, raw_dir, feed, flatten):
    raw = read_feed(spark, raw_dir, feed)
    ID.invalid_documents(raw).write.mode("overwrite").parquet(run_folder(spark, f"quarantine_{feed}"))
    return flatten(raw)


def flatten_identity_json_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flatten identity documents; invalid ones are also written to a quarantine table."""
    return _flatten_with_quarantine(spark, raw_dir, "raw_customer_identity", ID.flatten_identity)


def flatten_dataset_json_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flatten dataset profiles; invalid ones are also written to a quarantine table."""
    return _flatten_with_quarantine(spark, raw_dir, "raw_insurance_dataset", ID.flatten_dataset)


def mask_keep_ends_identity_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ID.mask_keep_ends_identity(read_feed(spark, raw_dir, "raw_customer_identity"))


# Keyed-token salt of the example run; real runs pass a secret.
EXAMPLE_SALT = "test-salt-7f3a"


def salted_identity_tokens_job(spark: SparkSession, raw_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    return ID.salted_identity_tokens(read_feed(spark, raw_dir, "raw_customer_identity"), salt)


# --- filters with optional cut-offs -------------------------------------------

def recent_dataset_profiles_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.recent_dataset_profiles(silver_from_raw(spark, raw_dir, AS_OF), AS_OF)


def claims_since_cutoff_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.claims_since_cutoff(silver_from_raw(spark, raw_dir, AS_OF))


def policies_since_cutoff_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.policies_since_cutoff(silver_from_raw(spark, raw_dir, AS_OF))


# --- validation and quality ----------------------------------------------------

def _stages(spark, raw_dir):
    return {job: stage_from_raw(spark, raw_dir, job, AS_OF) for job in STAGES}


def validation_counts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.validation_counts(_stages(spark, raw_dir), silver_from_raw(spark, raw_dir, AS_OF))


def rejects_by_rule_job(spark: SparkSession, raw_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Failing rows per rule; rejected rows are written as they came, with their failed rules, one table per job."""
    root = quarantine_dir or run_folder(spark, "rejects")
    for job in STAGES:
        stage = stage_from_raw(spark, raw_dir, job, AS_OF, keep_source=True)
        R.quarantine(stage).write.mode("overwrite").parquet(f"{root}/{job}")
    return R.rejects_by_rule(_stages(spark, raw_dir))


def null_rate_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.null_rate_report(_feeds(spark, raw_dir, schemas.TEXT_FEEDS))


def primary_key_violations_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.primary_key_violations(_feeds(spark, raw_dir, schemas.ALL_FEEDS))


def exact_duplicate_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.exact_duplicate_report(_feeds(spark, raw_dir, schemas.ALL_FEEDS))


def unparsable_amounts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.unparsable_amounts(_feeds(spark, raw_dir, ["raw_claims", "raw_policies"]))


def unparsable_dates_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.unparsable_dates(_feeds(spark, raw_dir, schemas.TEXT_FEEDS))


def flag_spelling_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.flag_spelling_report(read_feed(spark, raw_dir, "raw_claims"))


def late_arrival_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.late_arrival_report(_feeds(spark, raw_dir, schemas.TEXT_FEEDS))


def referential_integrity_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.referential_integrity_report(silver_from_raw(spark, raw_dir, AS_OF))


def feed_coverage_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.feed_coverage(_feeds(spark, raw_dir, ["raw_customers", "raw_customer_identity", "raw_insurance_dataset"]))


def shared_identity_numbers_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.shared_identity_numbers(
        _feeds(spark, raw_dir, ["raw_customers", "raw_customer_identity", "raw_insurance_dataset"]))


def identity_clusters_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.identity_clusters(
        _feeds(spark, raw_dir, ["raw_customers", "raw_customer_identity", "raw_insurance_dataset"]))


# --- claims and policies ---------------------------------------------------------

def high_claim_customers_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.high_claim_customers(silver_from_raw(spark, raw_dir, AS_OF))


def orphan_claims_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.orphan_claims(silver_from_raw(spark, raw_dir, AS_OF))


def claim_totals_by_policy_type_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.claim_totals_by_policy_type(silver_from_raw(spark, raw_dir, AS_OF))


def premium_by_policy_type_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.premium_by_policy_type(silver_from_raw(spark, raw_dir, AS_OF))


def monthly_claims_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.monthly_claims(silver_from_raw(spark, raw_dir, AS_OF))


def top_claimed_policies_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.top_claimed_policies(silver_from_raw(spark, raw_dir, AS_OF))


def investigation_queue_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.investigation_queue(silver_from_raw(spark, raw_dir, AS_OF))


def approx_claim_amount_quantiles_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.approx_claim_amount_quantiles(silver_from_raw(spark, raw_dir, AS_OF))


def approx_frequent_claim_policies_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.approx_frequent_claim_policies(silver_from_raw(spark, raw_dir, AS_OF))


def claim_amount_outliers_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.claim_amount_outliers(silver_from_raw(spark, raw_dir, AS_OF))


def audit_sample_claims_job(spark: SparkSession, raw_dir: str, seed: int = 7) -> DataFrame:
    return R.audit_sample_claims(read_feed(spark, raw_dir, "raw_claims"), seed)


# --- cover, decisions and versions ---------------------------------------------------

def claims_outside_cover_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Claims dated on a day when their policy covered nobody, to be looked at before they are paid."""
    return C.claims_outside_cover(silver_from_raw(spark, raw_dir, AS_OF))


def loss_ratio_by_policy_type_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Claims against the premium earned on covered days, per policy type and calendar year."""
    return C.loss_ratio_by_policy_type(silver_from_raw(spark, raw_dir, AS_OF), AS_OF)


def claims_by_risk_score_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Claim frequency and cost after each underwriting decision, per band of risk scores."""
    return C.claims_by_risk_score(silver_from_raw(spark, raw_dir, AS_OF), AS_OF)


def claim_development_triangle_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How the known total of each claim year grows from one year's end to the next, for setting reserves."""
    return H.claim_development_triangle(silver_from_raw(spark, raw_dir, AS_OF)["silver_claim"], AS_OF)


def claim_reopen_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Claims that went from a settled or closed status back to an open one, per policy type."""
    return H.claim_reopen_report(silver_from_raw(spark, raw_dir, AS_OF))


def customer_history_job(spark: SparkSession, raw_dir: str, history_dir: str | None = None) -> DataFrame:
    """Every past state of each customer, written as a table that replaces the previous one."""
    history = H.customer_history(silver_from_raw(spark, raw_dir, AS_OF)["silver_customer"])
    return _replaced(spark, history, history_dir, "customer_history")


def customer_master_job(spark: SparkSession, raw_dir: str, master_dir: str | None = None) -> DataFrame:
    """One record per person across customer ids and both profile feeds, written as a table that replaces the previous one."""
    from inscribe.plans.master import customer_master
    master = customer_master(silver_from_raw(spark, raw_dir, AS_OF), identity_clusters_job(spark, raw_dir))
    return _replaced(spark, master, master_dir, "customer_master")


# --- links and customers -----------------------------------------------------------

def negative_duration_links_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.negative_duration_links(silver_from_raw(spark, raw_dir, AS_OF))


def policy_owner_mismatch_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.policy_owner_mismatch(silver_from_raw(spark, raw_dir, AS_OF))


def customer_current_state_job(spark: SparkSession, raw_dir: str, state_path: str | None = None) -> DataFrame:
    """Current customer state, written as a snapshot table (replacing the previous one) and read back."""
    state = R.customer_current_state(silver_from_raw(spark, raw_dir, AS_OF)["silver_customer"])
    path = state_path or run_folder(spark, "customer_current_state")
    state.write.mode("overwrite").parquet(path)
    return spark.read.schema(state.schema).parquet(path)


# --- gold-based reports ----------------------------------------------------------------

def top_fanout_customers_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.top_fanout_customers(gold_detail_job(spark, raw_dir))


def approval_by_risk_profile_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.approval_by_risk_profile(_gold_summary(spark, raw_dir))


def approx_distinct_customers_by_policy_type_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.approx_distinct_customers_by_policy_type(_gold_summary(spark, raw_dir))


def profile_conflicts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.profile_conflicts(_gold_summary(spark, raw_dir))


def clear_identity_leak_check_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Text columns of the silver and gold outputs that contain a clear identity number (expected: none)."""
    from inscribe.plans.leaks import clear_identity_leak_check, clear_numbers
    silver = silver_from_raw(spark, raw_dir, AS_OF)
    outputs = {
        "silver_customer": silver["silver_customer"],
        "silver_identity": silver["silver_identity"],
        "silver_insurance_dataset": silver["silver_insurance_dataset"],
        "gold_detail": G.gold_detail(silver, AS_OF),
        "gold_summary": G.gold_summary(silver, AS_OF),
    }
    feeds = _feeds(spark, raw_dir, ["raw_customers", "raw_customer_identity", "raw_insurance_dataset"])
    return clear_identity_leak_check(outputs, clear_numbers(feeds))


# --- streams over the raw folder ---------------------------------------------------

def stream_land_claims_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    from inscribe.streaming.claims import stream_land_claims
    run = run_folder(spark, "stream_land_claims")
    return stream_land_claims(spark, raw_dir, f"{run}/bronze_claims", f"{run}/checkpoint")


def stream_silver_claims_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    from inscribe.streaming.claims import stream_silver_claims
    run = run_folder(spark, "stream_silver_claims")
    table = stream_silver_claims(spark, raw_dir, f"{run}/silver_claim", f"{run}/checkpoint")
    return table.select("claim_id_generated", "policy_id", "claim_amount", "date", "status", "investigation_required",
                        "src_transaction_date", "received_at")


def stream_silver_relation_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    from inscribe.streaming.relation import stream_silver_relation
    run = run_folder(spark, "stream_silver_relation")
    table = stream_silver_relation(spark, raw_dir, f"{run}/silver_relation", f"{run}/checkpoint")
    return table.select("customer_id", "policy_id", "start_date", "end_date", "status", "src_transaction_date")


def stream_claim_alerts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    from inscribe.streaming.claims import latest_policies_from_raw, stream_claim_alerts
    run = run_folder(spark, "stream_claim_alerts")
    return stream_claim_alerts(spark, raw_dir, latest_policies_from_raw(spark, raw_dir), run, f"{run}/checkpoint")


def stream_customer_null_monitor_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    from inscribe.streaming.monitor import stream_customer_null_monitor
    run = run_folder(spark, "stream_customer_null_monitor")
    return stream_customer_null_monitor(spark, raw_dir, f"{run}/per_day", f"{run}/checkpoint")


def stream_gold_summary_refresh_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    from inscribe.streaming.gold import stream_gold_summary_refresh
    run = run_folder(spark, "stream_gold_summary")
    return stream_gold_summary_refresh(spark, raw_dir, run, f"{run}/checkpoint")


# --- learned scores ------------------------------------------------------------------

def investigation_model_job(spark: SparkSession, raw_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every silver claim's need for investigation; the model is saved and its held-out AUC logged."""
    from inscribe.plans.models import investigation_model
    scored, _ = investigation_model(silver_from_raw(spark, raw_dir, AS_OF),
                                    model_path or run_folder(spark, "investigation_model"))
    return scored


def approval_model_job(spark: SparkSession, raw_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted approval outcome per underwriting row; the model is saved and its held-out accuracy logged."""
    from inscribe.plans.models import approval_model
    scored, _ = approval_model(silver_from_raw(spark, raw_dir, AS_OF), model_path or run_folder(spark, "approval_model"))
    return scored


def fuzzy_customer_matches_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer ids that look like the same person: same birth date, names within one edit."""
    from inscribe.plans.matching import fuzzy_customer_matches
    return fuzzy_customer_matches(_feeds(spark, raw_dir, ["raw_customers", "raw_insurance_dataset"]))


def customer_portfolio_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer: linked policies, policies in force, premium and coverage, claims and claimed amount."""
    silver = silver_from_raw(spark, raw_dir, AS_OF)
    return R.customer_portfolio(G.gold_summary(silver, AS_OF), G.gold_detail(silver, AS_OF))


def claim_settlement_lag_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days from claim date to settlement per policy type and claim month."""
    return R.claim_settlement_lag(silver_from_raw(spark, raw_dir, AS_OF))


def underwriting_score_drift_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly risk-score distribution and approval share of underwriting decisions."""
    return R.underwriting_score_drift(silver_from_raw(spark, raw_dir, AS_OF))


def losses_claimed_twice_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Losses that several claims ask for, and what paying all of them would cost too much."""
    return C.losses_claimed_twice(silver_from_raw(spark, raw_dir, AS_OF))


def policy_movement_by_month_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Policies in force, begun and ended per policy type and month, with the premium they carry."""
    return book.policy_movement_by_month(silver_from_raw(spark, raw_dir, AS_OF), AS_OF)


def peak_exposure_by_city_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The day on which most insured money was at risk at once, per city."""
    return book.peak_exposure_by_city(silver_from_raw(spark, raw_dir, AS_OF), AS_OF)


def policies_missing_from_gold_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Policies that the gold summary leaves out, with the reason."""
    feeds = _feeds(spark, raw_dir, ["raw_policies", "raw_customers", "raw_customer_policy_relation"])
    return book.policies_missing_from_gold(feeds, silver_from_raw(spark, raw_dir, AS_OF))
