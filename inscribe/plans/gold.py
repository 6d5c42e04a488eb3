"""Gold jobs: join the silver tables into customer/policy tables with lineage and alerts.

Both gold tables end with "one row per key, chosen by a sort order".  Joining
every version of every input and deduplicating the fanned-out result would
shuffle (customer versions x identity documents x links x policy versions x
claims x underwriting rows x dataset rows) per key.  Instead each input is
first reduced to one row per *join* key, ordered by its own share of the final
sort order.  Inside one output key the candidate rows are the product of the
sides' versions, and the lexicographic minimum of a product is the product of
the per-side minimums, so the reduction keeps the winner; the final ordered
deduplication then only has to merge the few rows that share a key through
links to missing policies.

Each job is a single chain of joins.  Customers without links get one
placeholder link row whose link columns are NULL, so people meet their links
in an inner join that adaptive execution may split for a customer with very
many links.
The claims of a policy that carries a large share of all claims are dealt into
slices, each of which meets the policy's links on its own, so no task gets all
of them; customers without links are spread in the same way.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inscribe import config, schemas
from inscribe.functions.lineage import audit_timestamp, record_hash, record_uuid
from inscribe.functions.parse import parse_date, parse_int
from inscribe.functions.repair import duration_days, fill_default, floor_at_zero, null_if_negative, positive_or_zero
from inscribe.operators.relational import keep_first, latest_first

log = logging.getLogger(__name__)

Silver = Mapping[str, DataFrame]


def _asc(cols) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def _attach_links(people: DataFrame, links: DataFrame, silver: Silver) -> DataFrame:
    """People with each of their links, and one row with NULL link columns for people without links.

    An inner join against the links plus one placeholder row per customer
    without a link gives the left join's rows, while letting adaptive
    execution split a customer with a very large number of links.  ``links``
    come with their policies: joined later, all customers without a link would
    meet in one task.
    """
    customer_ids = silver["silver_customer"].select("customer_id")
    linked_ids = silver["silver_relation"].select("customer_id").distinct()
    placeholders = customer_ids.distinct().join(linked_ids, "customer_id", "left_anti")
    link_side = links.unionByName(placeholders, allowMissingColumns=True)
    return people.join(link_side, "customer_id", "inner")


def _finish(rows: DataFrame, key: list[str], order: list[Column], out_schema, sep: str, as_of) -> DataFrame:
    """One row per key in ``order`` (NULL keys equal), then the lineage columns."""
    return (
        keep_first(rows, key, order)
        .withColumns({
            "record_uuid": record_uuid(),
            "record_hash_id": record_hash(key, sep),
            "ingested_at": audit_timestamp(as_of),
        })
        .select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in out_schema.fields])
    )


# --- gold detail -----------------------------------------------------------

DETAIL_KEY = ["customer_id", "policy_id", "claim_id"]
_DETAIL_SORT = [f.name for f in schemas.GOLD_DETAIL.fields if f.name not in schemas.LINEAGE_COLUMNS]


def detail_order() -> list[Column]:
    """Latest link source date first, then the output columns ascending, NULLs last."""
    return [F.col("_link_src").desc_nulls_last()] + _asc(_DETAIL_SORT)


def gold_detail(silver: Silver, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """One row per (customer, policy, claim) from the seven silver tables.

    Customers left-join identity, links, policies (by the link's policy id),
    claims (by the link's policy id), underwriting (by the link's policy id
    and the customer) and dataset profiles.  ``policy_id`` is the policy's,
    NULL when the linked policy is missing.  Per key the row with the latest
    link source date wins, ties by the other columns ascending, NULLs last.
    """
    customers = keep_first(
        silver["silver_customer"].select(
            "customer_id", "name", "dob", "age", "door_no", "street", "city", "state", "country"),
        ["customer_id"], _asc(["name", "dob", "age", "door_no", "street", "city", "state", "country"]))
    identity = keep_first(
        silver["silver_identity"].select("customer_id", "masked_dl_number", "masked_aadhaar_number"),
        ["customer_id"], _asc(["masked_dl_number", "masked_aadhaar_number"]))
    dataset = keep_first(
        silver["silver_insurance_dataset"].filter(F.col("customer_id").isNotNull()).select(
            "customer_id", "credit_score", "risk_profile", "claims_history", "src_transaction_date"),
        ["customer_id"], _asc(["credit_score", "risk_profile", "claims_history", "src_transaction_date"]))
    links = keep_first(
        silver["silver_relation"].select(
            "customer_id", F.col("policy_id").alias("link_policy_id"),
            F.col("src_transaction_date").alias("_link_src"), F.col("start_date").alias("policy_start_date"),
            F.col("end_date").alias("policy_end_date"), F.col("status").alias("relation_status")),
        ["customer_id", "link_policy_id"],
        latest_first(["_link_src"], ["policy_start_date", "policy_end_date", "relation_status"]))
    policies = keep_first(
        silver["silver_policy"].select(
            F.col("policy_id").alias("link_policy_id"), "policy_id", "policy_type", "premium", "coverage_amount",
            F.col("status").alias("policy_status")),
        ["link_policy_id"], _asc(["policy_type", "premium", "coverage_amount", "policy_status"]))
    underwriting = keep_first(
        silver["silver_underwriting"].select(
            "customer_id", F.col("policy_id").alias("link_policy_id"),
            F.col("risk_score").alias("underwriting_risk_score"), "approval_status"),
        ["customer_id", "link_policy_id"], _asc(["underwriting_risk_score", "approval_status"]))
    claims = keep_first(
        silver["silver_claim"].select(
            F.col("policy_id").alias("link_policy_id"), "claim_id", "investigation_required", "claim_amount",
            F.col("date").alias("claim_date"), F.col("status").alias("claim_status")),
        ["link_policy_id", "claim_id"], _asc(["investigation_required", "claim_amount", "claim_date", "claim_status"]))

    people = customers.join(identity, "customer_id", "left").join(dataset, "customer_id", "left")
    links = links.join(policies, "link_policy_id", "left").join(underwriting, ["customer_id", "link_policy_id"], "left")
    rows = _attach_claims(_attach_links(people, links, silver), claims, silver)
    return _finish(rows, DETAIL_KEY, detail_order(), schemas.GOLD_DETAIL, "||", as_of)


CLAIMS_PER_SLICE = 4096


def _attach_claims(linked: DataFrame, claims: DataFrame, silver: Silver, per_slice: int = CLAIMS_PER_SLICE) -> DataFrame:
    """Linked people with each claim of the linked policy, and one row with NULL claim columns where there is none.

    A policy with more than ``per_slice`` claims has them dealt into slices by
    claim id, and its links are repeated once per slice.
    """
    counts = silver["silver_claim"].groupBy(F.col("policy_id").alias("link_policy_id")).agg(F.count(F.lit(1)).alias("n"))
    # At most one row per ``per_slice`` claims, so the table stays small.
    large = F.broadcast(counts.filter(F.col("n") > per_slice).select(
        "link_policy_id", F.ceil(F.col("n") / per_slice).cast("int").alias("_slices")))
    sliced = claims.join(large, "link_policy_id", "left").withColumns({
        "_slice": F.pmod(F.hash("claim_id"), F.coalesce("_slices", F.lit(1))), "_claimed": F.lit(True)}).drop("_slices")
    # Customers without a link have no claims to meet; any number spreads them.
    slices = F.when(F.col("link_policy_id").isNull(), F.array(F.hash("customer_id"))).otherwise(
        F.sequence(F.lit(0), F.coalesce("_slices", F.lit(1)) - 1))
    rows = linked.join(large, "link_policy_id", "left").withColumn("_slice", F.explode(slices)).join(
        sliced, ["link_policy_id", "_slice"], "left")
    return rows.filter(F.col("_claimed") | F.col("_slices").isNull())  # a slice may be empty, its policy is not


# --- gold summary ----------------------------------------------------------

def _reduce_latest(df: DataFrame, key: list[str], dated: bool = True) -> DataFrame:
    """One row per key: latest source date first, ties by the other non-random columns ascending."""
    others = [c for c in df.columns
              if c not in key and c != "src_transaction_date" and c not in schemas.RANDOM_COLUMNS]
    order = latest_first(["src_transaction_date"] if dated else [], others)
    return keep_first(df, key, order)


def summary_inputs(silver: Silver) -> dict[str, DataFrame]:
    """The silver tables reduced to one row per key, as the gold summary uses them."""
    return {
        "customers": _reduce_latest(silver["silver_customer"], ["customer_id"]),
        "identity": _reduce_latest(silver["silver_identity"], ["customer_id"], dated=False),
        "dataset": _reduce_latest(silver["silver_insurance_dataset"], ["customer_id"]),
        "policies": _reduce_latest(silver["silver_policy"], ["policy_id"]),
        "links": _reduce_latest(silver["silver_relation"], ["customer_id", "policy_id"]),
        "underwriting": _reduce_latest(silver["silver_underwriting"], ["customer_id", "policy_id"]),
    }


SUMMARY_KEY = ["customer_id", "policy_id"]
_SUMMARY_SORT = [f.name for f in schemas.GOLD_SUMMARY.fields if f.name not in schemas.LINEAGE_COLUMNS]


def summary_order() -> list[Column]:
    """The output columns ascending, NULLs last."""
    return _asc(_SUMMARY_SORT)


def gold_summary_rows(silver: Silver, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Gold summary plus ``credit_score_missing`` (the score was NULL before the default)."""
    r = summary_inputs(silver)
    credit = parse_int("credit_score")
    customers = r["customers"].select(
        "customer_id",
        F.col("name").alias("customer_name"),
        parse_date("dob").alias("dob"),
        positive_or_zero(parse_int("age")).alias("age"),
        "city", "state", "country",
        fill_default(credit, config.DEFAULT_CREDIT_SCORE).alias("credit_score"),
        credit.isNull().alias("credit_score_missing"),
        "risk_profile",
        floor_at_zero(parse_int("claims_history")).alias("claims_history"),
    )
    identity = r["identity"].select(
        "customer_id", F.col("aadhaar_prefix_mask").alias("masked_aadhaar"),
        F.col("dl_prefix_mask").alias("masked_dl"))
    links = r["links"].select(
        "customer_id", F.col("policy_id").alias("link_policy_id"), "start_date", "end_date",
        F.col("status").alias("policy_status"))
    policies = r["policies"].select(
        F.col("policy_id").alias("link_policy_id"), "policy_id", "policy_type", "premium", "coverage_amount")
    underwriting = r["underwriting"].select(
        "customer_id", "policy_id", null_if_negative("risk_score").alias("risk_score"), "approval_status")
    dataset = r["dataset"].filter(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("credit_score").alias("ds_credit_score"),
        F.col("risk_profile").alias("ds_risk_profile"), F.col("claims_history").alias("ds_claims_history"))

    people = customers.join(identity, "customer_id", "left").join(dataset, "customer_id", "left")
    links = links.join(policies, "link_policy_id", "left").join(underwriting, ["customer_id", "policy_id"], "left")
    rows = _attach_links(people, links, silver).withColumn("policy_duration", duration_days("start_date", "end_date"))
    schema = T.StructType(schemas.GOLD_SUMMARY.fields + [T.StructField("credit_score_missing", T.BooleanType())])
    return _finish(rows, SUMMARY_KEY, summary_order(), schema, ":", as_of)


def gold_summary(silver: Silver, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """One row per (customer, policy): deduplicated, repaired inputs joined, with prefix masks.

    Repairs: age not above 0 becomes 0, a missing credit score 650, a
    negative claims history 0, a negative risk score NULL.  Clear identity
    numbers are never read: the masks come from the identity table's prefix masks.
    """
    return gold_summary_rows(silver, as_of).drop("credit_score_missing")


def claims_per_customer(silver: Silver) -> DataFrame:
    """Every silver claim attributed to its policy's owner (one policy row per policy id).

    Claims are pre-counted per policy before the join, so a policy carrying a
    large share of all claims costs one row in the shuffle, not all its claims.
    """
    per_policy = silver["silver_claim"].groupBy("policy_id").agg(F.count(F.lit(1)).alias("claims"))
    owners = summary_inputs(silver)["policies"].select("policy_id", "customer_id")
    return (
        per_policy.join(owners, "policy_id", "inner")
        .groupBy("customer_id")
        .agg(F.sum("claims").alias("claim_count"), F.count(F.lit(1)).alias("policy_count"))
    )


def gold_summary_alerts(silver: Silver, as_of=config.DEFAULT_AS_OF,
                        null_threshold: float = config.CREDIT_SCORE_NULL_RATE_THRESHOLD,
                        claim_limit: int = config.HIGH_CLAIM_LIMIT, summary: DataFrame | None = None) -> DataFrame:
    """The two gold-summary data-quality alerts as rows.

    ``credit_score_null_rate``: share of gold summary rows whose credit score
    was missing before the default; fires strictly above the threshold.
    ``high_claim_customers``: customers with more than ``claim_limit`` claims,
    counting every claim; fires when there is at least one.

    Given an already written ``summary``, its rows are joined with the
    reduced customers' score flags instead of rebuilding the summary.
    """
    if summary is None:
        summary = gold_summary_rows(silver, as_of)
    else:
        flags = summary_inputs(silver)["customers"].select(
            "customer_id", parse_int("credit_score").isNull().alias("credit_score_missing"))
        summary = summary.select("customer_id").join(flags, "customer_id", "left")
    score = summary.agg(
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(F.col("credit_score_missing")).alias("nulls"),
    ).select(
        F.lit("credit_score_null_rate").alias("alert_name"),
        F.col("rows_checked").cast("bigint"),
        F.try_divide(F.col("nulls").cast("double"), F.col("rows_checked")).alias("measured"),
        F.lit(float(null_threshold)).alias("threshold"),
    ).withColumn("fired", F.coalesce(F.col("measured") > F.col("threshold"), F.lit(False)))
    claims = claims_per_customer(silver).agg(
        F.coalesce(F.sum("claim_count"), F.lit(0)).alias("rows_checked"),
        F.count_if(F.col("claim_count") > claim_limit).alias("high"),
    ).select(
        F.lit("high_claim_customers").alias("alert_name"),
        F.col("rows_checked").cast("bigint"),
        F.col("high").cast("double").alias("measured"),
        F.lit(float(claim_limit)).alias("threshold"),
        (F.col("high") > 0).alias("fired"),
    )
    return score.unionByName(claims)


def report_alerts(alerts: DataFrame) -> list[str]:
    """Log each fired alert (the alert table has two rows) and return their names."""
    fired = [r["alert_name"] for r in alerts.filter("fired").select("alert_name", "measured").collect()]
    for name in fired:
        log.warning("data-quality alert fired: %s", name)
    return fired
