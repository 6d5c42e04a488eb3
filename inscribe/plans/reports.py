"""Data-quality and business reports over the raw, silver and gold tables.

Every report aggregates map-side before it shuffles (counts per policy before
joining policies, distinct ids before grouping), so a key that carries a large
share of all rows costs one row per task in the exchange.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inscribe import config
from inscribe.functions.parse import (
    parse_amount, parse_amount_with_units, parse_date, parse_flag, parse_source_date,
)
from inscribe.functions.privacy import mask_hash
from inscribe.operators.quality import primary_key_violations as _pk_violations
from inscribe.operators.quantiles import lower_quantile
from inscribe.operators.ranking import global_rank, top_k
from inscribe.plans import silver as S
from inscribe.plans.gold import summary_inputs
from inscribe.sources.feeds import to_bronze

Frames = Mapping[str, DataFrame]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def latest_policies(silver: Frames) -> DataFrame:
    """Silver policies, one row per policy id: latest source date, ties by other columns."""
    return summary_inputs(silver)["policies"]


# --- validation -------------------------------------------------------------

def validation_counts(stages: Mapping[str, "S.Stage"], silver: Frames) -> DataFrame:
    """Rows read, passing and written per silver job (one aggregate pass per job)."""
    frames = []
    for job, stage in stages.items():
        counts = stage.rows.agg(
            F.count(F.lit(1)).alias("rows_in"), F.count_if(stage.passed()).alias("rows_passed"))
        if job == "silver_relation":
            counts = counts.withColumn("rows_out", silver[job].select(F.count(F.lit(1))).scalar())
        else:
            counts = counts.withColumn("rows_out", F.col("rows_passed"))
        frames.append(counts.select(
            F.lit(job).alias("job_name"), "rows_in", "rows_passed",
            (F.col("rows_in") - F.col("rows_passed")).alias("rows_rejected"), "rows_out"))
    return _union(frames)


def rejects_by_rule(stages: Mapping[str, "S.Stage"]) -> DataFrame:
    """Input rows failing each rule of each silver job (a row may fail several)."""
    frames = []
    for job, stage in stages.items():
        names = list(stage.rules)
        agg = stage.rows.agg(
            F.count(F.lit(1)).alias("rows_in"),
            *[F.count_if(stage.rules[r]).alias(f"_r{i}") for i, r in enumerate(names)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.col(f"_r{i}").alias("rows_failing")) for i, r in enumerate(names)]))
        frames.append(agg.select(F.lit(job).alias("job_name"), stacked.alias("s"), "rows_in").select(
            "job_name", "s.rule", "s.rows_failing", "rows_in"))
    return _union(frames)


def quarantine(stage: "S.Stage") -> DataFrame:
    """Rows a silver job rejects, as its feed had them, with the names of the rules they fail.

    ``stage`` carries its source rows, in which identity numbers are masked.
    """
    failed = F.filter(
        F.array(*[F.when(fail, F.lit(name)) for name, fail in stage.rules.items()]), lambda x: x.isNotNull())
    return stage.rows.select("source_row", failed.alias("failed_rules")).filter(F.size("failed_rules") > 0).select(
        "source_row.*", "failed_rules")


def null_rate_report(feeds: Frames, threshold: float = config.CREDIT_SCORE_NULL_RATE_THRESHOLD) -> DataFrame:
    """NULL share of every column of the text feeds; alert strictly above ``threshold``."""
    frames = []
    for table, df in feeds.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)]))
        frames.append(agg.select(F.lit(table).alias("table_name"), stacked.alias("s"), "rows").select(
            "table_name", "s.column_name", "rows", "s.null_count"))
    out = _union(frames).withColumn("null_share", F.try_divide(F.col("null_count").cast("double"), F.col("rows")))
    return out.withColumn("alert", F.coalesce(F.col("null_share") > threshold, F.lit(False)))


def primary_key_violations(feeds: Frames) -> DataFrame:
    """NULL or repeated values of each feed's declared key."""
    keys = {"raw_customers": "customer_id", "raw_policies": "policy_id", "raw_claims": "claim_id",
            "raw_customer_identity": "id", "raw_insurance_dataset": "id"}
    return _union([_pk_violations(feeds[t], k, t) for t, k in keys.items()])


def exact_duplicate_report(feeds: Frames) -> DataFrame:
    """Rows, distinct rows (NULL equal to NULL) and the largest number of copies per feed."""
    frames = []
    for table, df in feeds.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        frames.append(copies.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.coalesce(F.max("copies"), F.lit(0)).cast("bigint").alias("max_copies"),
        ).select(F.lit(table).alias("table_name"), "rows", "distinct_rows",
                 (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"), "max_copies"))
    return _union(frames)


def _value_counts(df: DataFrame, table: str, column: str, bad: Column) -> DataFrame:
    raw = F.col(column)
    return (
        df.filter(raw.isNotNull() & bad).groupBy(raw.alias("raw_value")).agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "raw_value", "occurrences")
    )


def unparsable_amounts(feeds: Frames) -> DataFrame:
    """Distinct money texts each silver job reads as NULL, with their frequency."""
    claims, policies = feeds["raw_claims"], feeds["raw_policies"]
    return _union([
        _value_counts(claims, "raw_claims", "claim_amount", parse_amount("claim_amount").isNull()),
        _value_counts(policies, "raw_policies", "premium", parse_amount_with_units("premium").isNull()),
        _value_counts(policies, "raw_policies", "coverage_amount", parse_amount_with_units("coverage_amount").isNull()),
    ])


# Date columns checked, each with the rule of the silver job that reads it.
DATE_RULES = [
    ("raw_customers", "src_transaction_date", lambda c: parse_source_date(c)),
    ("raw_policies", "src_transaction_date", lambda c: parse_source_date(c)),
    ("raw_customer_policy_relation", "src_transaction_date", lambda c: parse_source_date(c, trim=True)),
    ("raw_customer_policy_relation", "start_date", lambda c: parse_date(c, trim=True)),
    ("raw_customer_policy_relation", "end_date", lambda c: parse_date(c, trim=True)),
    ("raw_claims", "src_transaction_date", lambda c: parse_source_date(c)),
    ("raw_claims", "date", lambda c: parse_date(c)),
    ("raw_underwriting", "src_transaction_date", lambda c: parse_source_date(c)),
]


def unparsable_dates(feeds: Frames) -> DataFrame:
    """Distinct date texts the silver jobs turn into NULL, per table and column."""
    return _union([_value_counts(feeds[t], t, c, rule(c).isNull()) for t, c, rule in DATE_RULES])


def flag_spelling_report(claims: DataFrame) -> DataFrame:
    """Every spelling of the investigation flag, what it parses to and how often."""
    return claims.groupBy(F.col("investigation_required").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("occurrences")
    ).select("raw_value", parse_flag("raw_value").alias("parsed"), "occurrences")


# Source-date rule of each text feed (the relation feed trims first).
SOURCE_DATE_RULES = {
    "raw_customers": False, "raw_policies": False, "raw_customer_policy_relation": True,
    "raw_claims": False, "raw_underwriting": False,
}


def late_arrival_report(feeds: Frames, late_days: int = 30) -> DataFrame:
    """Rows arriving more than ``late_days`` after their source date, per text feed."""
    frames = []
    for table, trim in SOURCE_DATE_RULES.items():
        lag = F.datediff(utc_date(F.col("received_at")), parse_source_date("src_transaction_date", trim=trim))
        frames.append(feeds[table].select(lag.alias("lag")).agg(
            F.count("lag").alias("measured_rows"),
            F.count_if(F.col("lag") > late_days).alias("late_rows"),
            F.max("lag").alias("max_lag_days"),
            F.count_if(F.col("lag") < 0).alias("negative_lag_rows"),
        ).select(F.lit(table).alias("table_name"), "measured_rows", "late_rows",
                 F.try_divide(F.col("late_rows").cast("double"), F.col("measured_rows")).alias("late_share"),
                 "max_lag_days", "negative_lag_rows"))
    return _union(frames)


# --- claims and policies -----------------------------------------------------

def claims_with_policy(silver: Frames) -> DataFrame:
    """Silver claims with the owner and type of their policy (one policy row per id)."""
    pol = latest_policies(silver).select(
        "policy_id", F.col("customer_id").alias("owner_customer_id"), "policy_type")
    return silver["silver_claim"].join(pol, "policy_id", "left")


def high_claim_customers(silver: Frames, limit: int = config.HIGH_CLAIM_LIMIT) -> DataFrame:
    """Customers with more than ``limit`` claims, counting every claim through its policy's owner."""
    from inscribe.plans.gold import claims_per_customer
    return claims_per_customer(silver).filter(F.col("claim_count") > limit).select(
        "customer_id", F.col("claim_count").cast("bigint"), F.col("policy_count").cast("bigint"))


def orphan_claims(silver: Frames) -> DataFrame:
    """Claim policy ids that match no silver policy (exact text), with rows and amount."""
    per_policy = silver["silver_claim"].groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("claim_rows"), F.sum("claim_amount").alias("claim_amount_total"))
    known = silver["silver_policy"].select("policy_id").distinct()
    return per_policy.join(known, "policy_id", "left_anti")


def claim_totals_by_policy_type(silver: Frames) -> DataFrame:
    """Claims, amounts and investigations per (policy type, claim status).

    Claims are first summed per (policy, status), so the join with policies
    carries one row per pair instead of every claim.
    """
    per_policy = silver["silver_claim"].groupBy("policy_id", F.col("status").alias("claim_status")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("claim_amount").alias("amount_total"),
        F.count("claim_amount").alias("amounts"),
        F.count_if(F.col("investigation_required")).alias("investigations"),
    )
    types = latest_policies(silver).select("policy_id", "policy_type")
    return (
        per_policy.join(types, "policy_id", "left")
        .groupBy("policy_type", "claim_status")
        .agg(F.sum("claims").cast("bigint").alias("claims"), F.sum("amount_total").alias("amount_total"),
             F.sum("amounts").alias("_amounts"), F.sum("investigations").cast("bigint").alias("investigations"))
        .select("policy_type", "claim_status", "claims", "amount_total",
                F.try_divide(F.col("amount_total"), F.col("_amounts")).alias("amount_avg"), "investigations")
    )


def premium_by_policy_type(silver: Frames) -> DataFrame:
    """Policies, premium and coverage totals per (policy type, status), one row per policy id."""
    return latest_policies(silver).groupBy("policy_type", "status").agg(
        F.count(F.lit(1)).alias("policies"),
        F.sum("premium").alias("premium_total"),
        F.sum("coverage_amount").alias("coverage_total"),
        F.count_if(F.col("premium").isNull()).alias("premium_missing"),
    )


def monthly_claims(silver: Frames) -> DataFrame:
    """Claims per calendar month of the claim date."""
    return (
        silver["silver_claim"].filter(F.col("date").isNotNull())
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").alias("amount_total"),
             F.count_if(F.col("investigation_required")).alias("investigations"),
             F.countDistinct("policy_id").alias("distinct_policies"))
    )


def top_claimed_policies(silver: Frames, k: int = 20) -> DataFrame:
    """The ``k`` policy ids with most claims and their share of all claims."""
    claims = silver["silver_claim"]
    total = claims.agg(F.count(F.lit(1))).scalar()
    per_policy = claims.groupBy("policy_id").agg(F.count(F.lit(1)).alias("claim_rows"))
    ranked = top_k(per_policy, [F.col("claim_rows").desc(), F.col("policy_id").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "policy_id", "claim_rows",
                         (F.col("claim_rows") / total).alias("claim_share"))


def investigation_queue(silver: Frames) -> DataFrame:
    """Claims flagged for investigation, largest amount first, with the policy owner."""
    flagged = claims_with_policy(silver).filter(F.col("investigation_required"))
    order = [F.col("claim_amount").desc_nulls_last(), F.col("claim_id_generated").asc(),
             F.col("claim_id").asc_nulls_last(), F.col("policy_id").asc_nulls_last(), F.col("date").asc_nulls_last()]
    ranked = global_rank(flagged, order)
    return ranked.select("rank", "claim_id", "policy_id", "claim_amount", "date", "status",
                         "owner_customer_id", "policy_type")


def claims_since_cutoff(silver: Frames, cutoff: _dt.date = config.CLAIM_CUTOFF) -> DataFrame:
    """Silver claims with source dates on or after ``cutoff``."""
    return silver["silver_claim"].filter(F.col("src_transaction_date") >= F.lit(cutoff)).select(
        "claim_id_generated", "policy_id", "claim_amount", "date", "investigation_required", "src_transaction_date")


def policies_since_cutoff(silver: Frames, cutoff: _dt.date = config.POLICY_CUTOFF) -> DataFrame:
    """Silver policies with source dates on or after ``cutoff``."""
    return silver["silver_policy"].filter(F.col("src_transaction_date") >= F.lit(cutoff)).select(
        "policy_id", "customer_id", "policy_type", "premium", "coverage_amount", "src_transaction_date")


def approx_claim_amount_quantiles(silver: Frames, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of claim amounts per policy type.

    ``percentile_approx`` keeps a mergeable sketch per task; its rank error is
    at most 1/accuracy.
    """
    amounts = claims_with_policy(silver).filter(F.col("claim_amount").isNotNull())
    return amounts.groupBy("policy_type").agg(
        F.count(F.lit(1)).alias("claims"),
        F.percentile_approx("claim_amount", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy).alias("_p"),
    ).select("policy_type", "claims", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
             F.col("_p")[2].alias("p99"))


def claim_amount_outliers(silver: Frames, factor: float = 10.0) -> DataFrame:
    """Claims above their policy type's lower median plus ``factor`` median absolute deviations."""
    amounts = claims_with_policy(silver).filter(F.col("claim_amount").isNotNull()).select(
        "policy_id", "claim_amount", "policy_type")
    median = lower_quantile(amounts, ["policy_type"], "claim_amount", 0.5, out="group_median")
    with_m = amounts.alias("a").join(
        median.alias("m"), F.col("a.policy_type").eqNullSafe(F.col("m.policy_type"))).select(
        "a.policy_id", "a.claim_amount", "a.policy_type", "m.group_median")
    dev = with_m.withColumn("_dev", F.abs(F.col("claim_amount") - F.col("group_median")))
    mad = lower_quantile(dev, ["policy_type"], "_dev", 0.5, out="group_mad")
    joined = dev.alias("d").join(
        mad.alias("s"), F.col("d.policy_type").eqNullSafe(F.col("s.policy_type"))).select(
        "d.policy_id", "d.claim_amount", "d.policy_type", "d.group_median", "s.group_mad")
    return joined.filter(
        (F.col("group_mad") > 0) & (F.col("claim_amount") > F.col("group_median") + F.lit(factor) * F.col("group_mad")))


def audit_sample_claims(feed: DataFrame, seed: int = 7, fraction: float = 0.01) -> DataFrame:
    """An independent ``fraction`` draw of silver claims (each status group sampled alike).

    ``feed`` is the claims feed as read from its files.  A row is kept by a
    hash of the seed, its file's name and its place in the file, so every
    status group, including NULL, is sampled at the same rate, and the same
    seed and files give the same sample however Spark splits them.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 32)) / (1 << 32)
    return S.silver_claim(to_bronze(feed.filter(draw < fraction), "raw_claims")).select(
        "policy_id", "claim_amount", "date", "status", "investigation_required")


def approx_frequent_claim_policies(silver: Frames, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Policy ids carrying at least ``support`` of all claims, from one-pass mergeable summaries."""
    from inscribe.operators.frequent import frequent_items
    return frequent_items(silver["silver_claim"], "policy_id", support, error).select(
        "policy_id", F.col("count_estimate").alias("claim_rows_estimate"))


# --- links and customers -----------------------------------------------------

def negative_duration_links(silver: Frames) -> DataFrame:
    """Links whose end date falls before their start date."""
    return silver["silver_relation"].filter(F.col("end_date") < F.col("start_date")).select(
        "customer_id", "policy_id", "start_date", "end_date",
        F.datediff("end_date", "start_date").alias("duration_days"))


def policy_owner_mismatch(silver: Frames) -> DataFrame:
    """Linked policies whose owner is none of the customers linked to them."""
    owners = latest_policies(silver).select("policy_id", F.col("customer_id").alias("owner_customer_id"))
    linked = silver["silver_relation"].select("policy_id", "customer_id").distinct()
    return (
        linked.join(owners, "policy_id", "inner")
        .groupBy("policy_id", "owner_customer_id")
        .agg(F.count(F.lit(1)).alias("linked_customers"),
             F.max((F.col("customer_id") == F.col("owner_customer_id")).cast("int")).alias("_owner_linked"))
        .filter(F.coalesce(F.col("_owner_linked"), F.lit(0)) == 0)
        .select("policy_id", "owner_customer_id", "linked_customers")
    )


def customer_current_state(silver_customers: DataFrame) -> DataFrame:
    """Latest silver record per customer id and how many versions it merges."""
    from inscribe.plans.gold import _reduce_latest
    latest = _reduce_latest(silver_customers, ["customer_id"])
    versions = silver_customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("versions"))
    return latest.join(versions, "customer_id").select(
        "customer_id", "name", "city", "state", "country", "credit_score", "risk_profile",
        "src_transaction_date", "versions")


def referential_integrity_report(silver: Frames) -> DataFrame:
    """Per reference between silver tables: child rows, rows and distinct keys without a parent."""
    refs = [
        ("relation_customer", "silver_relation", ["customer_id"], "silver_customer", ["customer_id"]),
        ("relation_policy", "silver_relation", ["policy_id"], "silver_policy", ["policy_id"]),
        ("policy_customer", "silver_policy", ["customer_id"], "silver_customer", ["customer_id"]),
        ("claim_policy", "silver_claim", ["policy_id"], "silver_policy", ["policy_id"]),
        ("underwriting_link", "silver_underwriting", ["customer_id", "policy_id"], "silver_relation",
         ["customer_id", "policy_id"]),
        ("identity_customer", "silver_identity", ["customer_id"], "silver_customer", ["customer_id"]),
        ("dataset_customer", "silver_insurance_dataset", ["customer_id"], "silver_customer", ["customer_id"]),
    ]
    frames = []
    for name, child, ckeys, parent, pkeys in refs:
        keys = [F.col(c).alias(f"_k{i}") for i, c in enumerate(ckeys)]
        notnull = F.lit(True)
        for c in ckeys:
            notnull = notnull & F.col(c).isNotNull()
        per_key = silver[child].filter(notnull).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        parents = silver[parent].select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(pkeys)]).distinct() \
            .withColumn("_found", F.lit(True))
        joined = per_key.join(parents, [f"_k{i}" for i in range(len(ckeys))], "left")
        frames.append(joined.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint")
            .alias("unmatched_rows"),
            F.count_if(F.col("_found").isNull()).alias("unmatched_keys"),
        ).select(F.lit(name).alias("reference"), "child_rows", "unmatched_rows", "unmatched_keys"))
    return _union(frames)


def recent_dataset_profiles(silver: Frames, as_of=config.DEFAULT_AS_OF, days: int = config.DATASET_RECENT_DAYS) -> DataFrame:
    """Dataset profiles whose source date is within ``days`` before the run date."""
    from inscribe.operators.quality import within_last_days
    return within_last_days(silver["silver_insurance_dataset"], "src_transaction_date", days, as_of).select(
        "id", "customer_id", "src_transaction_date")


# --- gold-based reports --------------------------------------------------------

def top_fanout_customers(detail: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with most gold detail rows."""
    claims = detail.groupBy("customer_id", "claim_id").agg(F.count(F.lit(1)).alias("rows")).groupBy("customer_id").agg(
        F.sum("rows").alias("gold_rows"), F.count("claim_id").alias("distinct_claims"))
    policies = detail.select("customer_id", "policy_id").distinct().groupBy(F.col("customer_id").alias("owner")).agg(
        F.count("policy_id").alias("distinct_policies"))
    per_customer = claims.join(policies, F.col("customer_id").eqNullSafe(F.col("owner")))
    ranked = top_k(per_customer, [F.col("gold_rows").desc(), F.col("customer_id").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "customer_id", "gold_rows", "distinct_policies", "distinct_claims")


def approval_by_risk_profile(summary: DataFrame) -> DataFrame:
    """Underwriting outcomes per stated risk profile (trimmed, lower-cased) from the gold summary."""
    profile = F.lower(F.regexp_replace(F.col("risk_profile"), r"^\s+|\s+$", ""))
    grouped = summary.filter(F.col("approval_status").isNotNull()).groupBy(
        profile.alias("risk_profile"), "approval_status").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("risk_score").alias("avg_risk_score"))
    per_profile = Window.partitionBy("risk_profile")
    return grouped.withColumn("share", F.col("rows") / F.sum("rows").over(per_profile))


def approx_distinct_customers_by_policy_type(summary: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per policy type from mergeable HLL sketches.

    HLL sketches store exact coupons while a group is small, so small groups
    are counted exactly; with 2^14 registers the relative error is about 0.8%.
    """
    return summary.filter(F.col("policy_type").isNotNull()).groupBy("policy_type").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("customers_estimate"),
        F.count(F.lit(1)).alias("rows"))


def profile_conflicts(summary: DataFrame) -> DataFrame:
    """Customers whose score, risk profile or claims history differ from the dataset feed."""
    per_customer = summary.select(
        "customer_id", "credit_score", "ds_credit_score", "risk_profile", "ds_risk_profile",
        "claims_history", "ds_claims_history").dropDuplicates(["customer_id"])
    def norm(c):
        return F.lower(F.trim(F.col(c)))

    diffs = [
        (~F.col("credit_score").eqNullSafe(F.col("ds_credit_score"))).cast("int"),
        (~norm("risk_profile").eqNullSafe(norm("ds_risk_profile"))).cast("int"),
        (~F.col("claims_history").eqNullSafe(F.col("ds_claims_history"))).cast("int"),
    ]
    matched = (F.col("ds_credit_score").isNotNull() | F.col("ds_risk_profile").isNotNull()
               | F.col("ds_claims_history").isNotNull())
    return per_customer.filter(matched).withColumn("fields_differing", diffs[0] + diffs[1] + diffs[2]).filter(
        F.col("fields_differing") > 0)


# --- identity numbers ----------------------------------------------------------

AADHAAR_SHAPE = r"^[0-9]{12}\z"


def identity_numbers(feeds: Frames) -> DataFrame:
    """``(customer_id, aadhaar, dl)`` from the customer feed and both JSON feeds, ids trimmed."""
    from inscribe.functions.json import parse_json_fields
    cust = feeds["raw_customers"].select(F.trim("customer_id").alias("customer_id"),
                                         F.col("aadhaar_number").alias("aadhaar"), F.col("dl_number").alias("dl"))
    out = [cust]
    for feed in ("raw_customer_identity", "raw_insurance_dataset"):
        f = parse_json_fields(feeds[feed], ["customer_id", "aadhaar_number", "dl_number"], keep=[], valid_col=None)
        out.append(f.select(F.trim("customer_id").alias("customer_id"),
                            F.col("aadhaar_number").alias("aadhaar"), F.col("dl_number").alias("dl")))
    return _union(out)


def aadhaar_key(c: Column) -> Column:
    """An Aadhaar number with spaces removed if it is exactly 12 digits, else NULL."""
    d = F.regexp_replace(c, " ", "")
    return F.when(d.rlike(AADHAAR_SHAPE), d)


def licence_key(c: Column) -> Column:
    """A licence number with spaces and leading zeros removed, if only digits and at least 8 long."""
    d = F.regexp_replace(F.regexp_replace(c, " ", ""), "^0+", "")
    return F.when(F.regexp_replace(c, " ", "").rlike(r"^[0-9]+$") & (F.length(d) >= 8), d)


def shared_identity_numbers(feeds: Frames) -> DataFrame:
    """Aadhaar numbers held by two or more customer ids, reported by hash only."""
    pairs = identity_numbers(feeds).select("customer_id", aadhaar_key(F.col("aadhaar")).alias("number")).filter(
        F.col("customer_id").isNotNull() & F.col("number").isNotNull()).distinct()
    return (
        pairs.groupBy("number").agg(F.count(F.lit(1)).alias("customer_count"),
                                    F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
        .filter(F.col("customer_count") >= 2)
        .select(mask_hash("number").alias("aadhaar_hash"), "customer_count", "customer_ids")
    )


def identity_clusters(feeds: Frames) -> DataFrame:
    """Customer ids linked directly or through chains by shared Aadhaar or licence numbers."""
    from inscribe.operators.graph import connected_components
    from inscribe.sources.stored import discard, written
    keys = F.array(F.concat(F.lit("A:"), aadhaar_key(F.col("aadhaar"))), F.concat(F.lit("D:"), licence_key(F.col("dl"))))
    # Written once: a join with the union of the feeds would parse them again and read all of them in a few tasks.
    # The numbers are hashed, as clear ones must not reach a written table.
    edges = written(identity_numbers(feeds).select("customer_id", F.explode(keys).alias("key")).filter(
        F.col("customer_id").isNotNull() & F.col("key").isNotNull()).select(
        "customer_id", F.unhex(mask_hash("key")).alias("key")).distinct(), "identity_keys")
    # Keys held by a single id link nobody; dropping them first keeps the rounds small.
    shared = edges.groupBy("key").agg(F.count(F.lit(1)).alias("_ids")).filter(F.col("_ids") >= 2)
    comp = connected_components(edges.join(shared.select("key"), "key", "left_semi"), node="customer_id", key="key")
    discard(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").filter(F.col("cluster_size") >= 2).select(
        "customer_id", F.col("component").alias("cluster_id"), "cluster_size")


def feed_coverage(feeds: Frames) -> DataFrame:
    """Distinct customer ids per combination of the three customer feeds."""
    from inscribe.functions.json import parse_json_fields
    ids = [feeds["raw_customers"].select(F.trim("customer_id").alias("cid"))
           .withColumns({"c": F.lit(1), "i": F.lit(0), "d": F.lit(0)})]
    for feed, flags in (("raw_customer_identity", (0, 1, 0)), ("raw_insurance_dataset", (0, 0, 1))):
        f = parse_json_fields(feeds[feed], ["customer_id"], keep=[], valid_col=None)
        ids.append(f.select(F.trim("customer_id").alias("cid")).withColumns(
            {"c": F.lit(flags[0]), "i": F.lit(flags[1]), "d": F.lit(flags[2])}))
    per_id = _union(ids).filter(F.col("cid").isNotNull()).groupBy("cid").agg(
        F.max("c").alias("c"), F.max("i").alias("i"), F.max("d").alias("d"))
    return per_id.groupBy(
        (F.col("c") == 1).alias("in_customers"), (F.col("i") == 1).alias("in_identity"),
        (F.col("d") == 1).alias("in_dataset")).agg(F.count(F.lit(1)).alias("customers"))


# Link statuses counted as in force.
IN_FORCE_STATUSES = ["ACTIVE", "RENEWED"]


def customer_portfolio(summary: DataFrame, detail: DataFrame) -> DataFrame:
    """One row per gold customer: linked policies, those in force, premium and coverage, claims and amounts.

    Policy figures come from the gold summary (one row per customer and
    policy); claim figures from the gold detail, each claim counted once per
    customer (a claim re-sent under two policies counts its smaller amount).
    Both sides are aggregated per customer before they are joined.
    """
    policies = summary.groupBy("customer_id").agg(
        F.count("policy_id").alias("policies"),
        F.count_if(F.col("policy_id").isNotNull() & F.upper(F.trim("policy_status")).isin(*IN_FORCE_STATUSES))
        .alias("policies_in_force"),
        F.sum("premium").alias("premium_total"),
        F.sum("coverage_amount").alias("coverage_total"),
    )
    claims = (
        detail.filter(F.col("claim_id").isNotNull())
        .groupBy("customer_id", "claim_id")
        .agg(F.min("claim_amount").alias("amount"),
             F.max(F.col("investigation_required").cast("int")).alias("flagged"))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("claims"), F.sum("amount").alias("claimed_amount"),
             F.coalesce(F.sum("flagged"), F.lit(0)).cast("bigint").alias("investigations"))
    )
    return policies.join(claims, "customer_id", "left").select(
        "customer_id", "policies", "policies_in_force", "premium_total", "coverage_total",
        F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"), "claimed_amount",
        F.coalesce("investigations", F.lit(0)).cast("bigint").alias("investigations"))


# Claim statuses that close a claim.
FINAL_CLAIM_STATUSES = ["settled", "closed"]


def claim_settlement_lag(silver: Frames, accuracy: int = 10_000) -> DataFrame:
    """Days from claim date to the first settled or closed version, per policy type and claim month.

    Only real claim ids are followed across their re-sent versions: per claim
    id, the claim date is its earliest non-NULL date and the settlement the
    earliest source date of a version whose trimmed, lower-cased status is
    settled or closed; the policy is that version's, the smallest of several.  Claims are reduced per
    id before the join with policies, so a claim costs one row in the shuffle.
    """
    claims = silver["silver_claim"].filter(~F.col("claim_id_generated"))
    status = F.lower(F.trim("status"))
    closed = F.when(status.isin(*FINAL_CLAIM_STATUSES) & F.col("src_transaction_date").isNotNull(),
                    F.struct(F.col("src_transaction_date").alias("day"), "policy_id"))
    per_claim = claims.groupBy("claim_id").agg(
        F.min("date").alias("claim_date"), F.min(closed).alias("closed"),
    ).select("claim_id", "claim_date", F.col("closed.day").alias("settled_on"), F.col("closed.policy_id").alias("policy_id")
    ).filter(F.col("claim_date").isNotNull() & F.col("settled_on").isNotNull())
    types = latest_policies(silver).select("policy_id", "policy_type")
    lagged = per_claim.join(types, "policy_id", "left").withColumn(
        "lag_days", F.datediff("settled_on", "claim_date"))
    return lagged.groupBy("policy_type", F.trunc("claim_date", "month").alias("claim_month")).agg(
        F.count(F.lit(1)).alias("settled_claims"),
        F.avg("lag_days").alias("avg_lag_days"),
        F.percentile_approx("lag_days", 0.5, accuracy).alias("median_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        F.count_if(F.col("lag_days") < 0).alias("settled_before_claim_date"),
    )


def underwriting_score_drift(silver: Frames, accuracy: int = 10_000) -> DataFrame:
    """Per month of the underwriting source date: decisions, risk-score mean and quartiles, approval share.

    An outcome counts as approved when its trimmed, lower-cased approval
    status starts with "approved" (so "Approved With Loading" counts).
    """
    uw = silver["silver_underwriting"].withColumn("month", F.trunc("src_transaction_date", "month"))
    approved = F.lower(F.trim("approval_status")).startswith("approved")
    return uw.groupBy("month").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.percentile_approx("risk_score", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).alias("_q"),
        F.count_if(approved).alias("approved"),
    ).select("month", "decisions", "avg_risk_score", F.col("_q")[0].alias("p25_risk_score"),
             F.col("_q")[1].alias("p50_risk_score"), F.col("_q")[2].alias("p75_risk_score"),
             (F.col("approved") / F.col("decisions")).alias("approval_share"))
