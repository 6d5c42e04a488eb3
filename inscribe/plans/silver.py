"""Silver jobs: clean, fingerprint, mask and validate each bronze table.

Each job is split into a *stage* that parses and derives columns and a set of
named *rules* (a Column that is true when the row fails that rule).  The
silver table keeps rows that fail no rule; ``rejects_by_rule`` and
``validation_counts`` count the same rules, so reports and jobs can never
disagree.  Filters run before random UUIDs are added, which keeps them
eligible for pushdown and keeps the UUIDs off rejected rows.

Fingerprints follow the feed specification: three of them (customer, policy,
underwriting) are taken from the raw values, before cleaning.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inscribe import config, schemas
from inscribe.functions.json import parse_json_fields
from inscribe.functions.lineage import audit_timestamp, record_hash, record_uuid
from inscribe.functions.parse import (
    parse_amount, parse_amount_with_units, parse_date, parse_flag, parse_int, parse_source_date,
    parse_unsigned,
)
from inscribe.functions.privacy import mask_hash, mask_hash_keep_suffix, mask_keep_prefix, star_identity_fields
from inscribe.functions.text import title_text, trim_text, upper_text
from inscribe.operators.relational import keep_first, latest_first


@dataclass
class Stage:
    """Parsed rows of one silver job and the rules they are validated with."""

    rows: DataFrame
    rules: dict[str, Column]

    def passed(self) -> Column:
        ok = F.lit(True)
        for fail in self.rules.values():
            ok = ok & ~fail
        return ok

    def valid_rows(self) -> DataFrame:
        return self.rows.filter(self.passed())


SOURCE_ROW = "source_row"


def with_source_row(bronze: DataFrame) -> DataFrame:
    """Add the row itself as a struct, with identity numbers hashed (in documents: starred out)."""
    mask = {"aadhaar_number": mask_hash, "dl_number": mask_hash, "data": star_identity_fields}
    return bronze.withColumn(SOURCE_ROW, F.struct(*[mask.get(c, F.col)(c).alias(c) for c in bronze.columns]))


def _source_row(bronze: DataFrame) -> list[str]:
    return [SOURCE_ROW] if SOURCE_ROW in bronze.columns else []


def _missing(c: str) -> Column:
    return F.col(c).isNull()


def _cutoff_fails(c: str, cutoff: _dt.date) -> Column:
    return F.col(c).isNull() | (F.col(c) < F.lit(cutoff))


# --- customers -------------------------------------------------------------

def customer_stage(bronze: DataFrame, cutoff: _dt.date = config.CUSTOMER_CUTOFF) -> Stage:
    rows = bronze.withColumns({
        "record_hash_id": record_hash(["customer_id", "name", "dob", "dl_number", "aadhaar_number"]),
        "src_transaction_date": parse_source_date("src_transaction_date"),
        "name": title_text("name"),
        "city": title_text("city"),
        "state": title_text("state"),
        "country": title_text("country"),
        "masked_aadhaar": mask_hash("aadhaar_number"),
        "masked_dl": mask_hash("dl_number"),
        "_age": parse_int("age"),
    })
    rules = {
        "src_cutoff": _cutoff_fails("src_transaction_date", cutoff),
        "customer_id": _missing("customer_id"),
        "name": _missing("name"),
        "dob": _missing("dob"),
        "credit_score": _missing("credit_score"),
        "risk_profile": _missing("risk_profile"),
        "age": F.coalesce(F.col("_age") <= 0, F.lit(True)),
    }
    return Stage(rows, rules)


def silver_customer(bronze: DataFrame, cutoff: _dt.date = config.CUSTOMER_CUTOFF, keep_clear: bool = False) -> DataFrame:
    """Silver customers: recent, fingerprinted, title-cased, masked and validated.

    Clear identity numbers are dropped unless ``keep_clear``.
    """
    out = [f.name for f in schemas.SILVER_CUSTOMER.fields]
    if keep_clear:
        out += ["aadhaar_number", "dl_number"]
    return customer_stage(bronze, cutoff).valid_rows().withColumn("customer_uuid", record_uuid()).select(*out)


# --- identity documents ----------------------------------------------------

def identity_stage(bronze: DataFrame) -> Stage:
    rows = parse_json_fields(bronze, schemas.IDENTITY_FIELDS, keep=["id", "received_at", *_source_row(bronze)],
                             valid_col=None).select(
        F.col("id").cast("bigint").alias("id"), *schemas.IDENTITY_FIELDS, "received_at", *_source_row(bronze))
    rules = {f: _missing(f) for f in schemas.IDENTITY_FIELDS}
    return Stage(rows, rules)


def silver_identity(bronze: DataFrame, keep_clear: bool = False) -> DataFrame:
    """Silver identity documents: hashed and prefix-masked numbers, fingerprint, validated.

    The prefix masks (first 4 Aadhaar / 2 licence characters and a fixed run of
    stars) are kept so the gold summary never needs the clear numbers.
    """
    out = [f.name for f in schemas.SILVER_IDENTITY.fields]
    if keep_clear:
        out += ["aadhaar_number", "dl_number"]
    return (
        identity_stage(bronze).valid_rows()
        .withColumns({
            "masked_aadhaar_number": mask_hash("aadhaar_number"),
            "masked_dl_number": mask_hash("dl_number"),
            "aadhaar_prefix_mask": mask_keep_prefix("aadhaar_number", 4, 8),
            "dl_prefix_mask": mask_keep_prefix("dl_number", 2, 6),
        })
        .withColumn("record_hash_id", record_hash(["customer_id", "masked_aadhaar_number", "masked_dl_number"]))
        .withColumn("record_uuid", record_uuid())
        .select(*out)
    )


# --- policies --------------------------------------------------------------

def policy_stage(bronze: DataFrame, cutoff: _dt.date | None = None) -> Stage:
    rows = bronze.withColumns({
        "record_hash_id": record_hash(["policy_id", "customer_id", "policy_type"]),
        "src_transaction_date": parse_source_date("src_transaction_date"),
        "policy_type": title_text("policy_type"),
        "status": title_text("status"),
        "premium": parse_amount_with_units("premium"),
        "coverage_amount": parse_amount_with_units("coverage_amount"),
    })
    rules = {c: _missing(c) for c in ("policy_id", "customer_id", "policy_type")}
    if cutoff is not None:
        rules["src_cutoff"] = _cutoff_fails("src_transaction_date", cutoff)
    return Stage(rows, rules)


def silver_policy(bronze: DataFrame, cutoff: _dt.date | None = None) -> DataFrame:
    """Silver policies: fingerprinted, title-cased, amounts parsed; both ids and a type required.

    A bad amount becomes NULL and the row stays.  ``cutoff`` optionally keeps
    only source dates on or after it.
    """
    out = [f.name for f in schemas.SILVER_POLICY.fields]
    return policy_stage(bronze, cutoff).valid_rows().withColumn("policy_uuid", record_uuid()).select(*out)


# --- customer-policy links -------------------------------------------------

def relation_stage(bronze: DataFrame, as_of=config.DEFAULT_AS_OF, cutoff: _dt.date = config.RELATION_CUTOFF) -> Stage:
    rows = bronze.withColumns({
        "customer_id": trim_text("customer_id"),
        "policy_id": trim_text("policy_id"),
        "start_date": parse_date("start_date", trim=True),
        "end_date": parse_date("end_date", trim=True),
        "src_transaction_date": parse_source_date("src_transaction_date", trim=True),
        "status": upper_text("status"),
        "received_at": F.coalesce(F.col("received_at"), audit_timestamp(as_of)),
    })
    rules = {
        "src_cutoff": _cutoff_fails("src_transaction_date", cutoff),
        "customer_id": _missing("customer_id"),
        "policy_id": _missing("policy_id"),
        "start_date": _missing("start_date"),
    }
    return Stage(rows, rules)


RELATION_KEY = ["customer_id", "policy_id", "start_date"]


def relation_order() -> list[Column]:
    """Latest source date first, then end date, status and arrival time ascending, NULLs last."""
    return latest_first(["src_transaction_date"], ["end_date", "status", "received_at"])


def silver_relation(bronze: DataFrame, as_of=config.DEFAULT_AS_OF, cutoff: _dt.date = config.RELATION_CUTOFF) -> DataFrame:
    """Silver links: trimmed and parsed, recent only, one row per (customer, policy, start date).

    The latest source date wins; ties go to the smallest end date, status and
    arrival time.
    """
    valid = relation_stage(bronze, as_of, cutoff).valid_rows().select(
        "customer_id", "policy_id", "start_date", "end_date", "status", "src_transaction_date", "received_at",
    )
    return (
        keep_first(valid, RELATION_KEY, relation_order())
        .withColumn("record_uuid", record_uuid())
        .withColumn("record_hash_id", record_hash(RELATION_KEY))
        .select(*[f.name for f in schemas.SILVER_RELATION.fields])
    )


# --- claims ----------------------------------------------------------------

def claim_stage(bronze: DataFrame, as_of=config.DEFAULT_AS_OF, cutoff: _dt.date | None = None) -> Stage:
    rows = bronze.withColumns({
        "claim_amount": parse_amount("claim_amount"),
        "date": parse_date("date"),
        "status": title_text("status"),
        "investigation_required": parse_flag("investigation_required"),
        "src_transaction_date": parse_source_date("src_transaction_date"),
        "received_at": audit_timestamp(as_of),
    })
    rules = {"policy_id": _missing("policy_id")}
    if cutoff is not None:
        rules["src_cutoff"] = _cutoff_fails("src_transaction_date", cutoff)
    return Stage(rows, rules)


def silver_claim(bronze: DataFrame, as_of=config.DEFAULT_AS_OF, cutoff: _dt.date | None = None) -> DataFrame:
    """Silver claims: ids filled, amount/date/flag parsed, fingerprinted; a policy id required.

    A missing claim id gets a random UUID (``claim_id_generated``); the
    fingerprint covers the filled id, so only fingerprints of raw ids are stable.
    """
    valid = claim_stage(bronze, as_of, cutoff).valid_rows()
    return (
        valid.withColumns({
            "claim_id_generated": F.col("claim_id").isNull(),
            "claim_id": F.coalesce(F.col("claim_id"), record_uuid()),
        })
        .withColumns({"claim_uuid": record_uuid(), "record_uuid": record_uuid()})
        .withColumn("record_hash_id", record_hash(["claim_id", "policy_id", "date"]))
        .select(*[f.name for f in schemas.SILVER_CLAIM.fields])
    )


# --- underwriting ----------------------------------------------------------

def underwriting_stage(bronze: DataFrame) -> Stage:
    rows = bronze.withColumns({
        "record_hash_id": record_hash(["customer_id", "policy_id", "risk_score"]),
        "src_transaction_date": parse_source_date("src_transaction_date"),
        "approval_status": title_text("approval_status"),
        "risk_score": parse_unsigned("risk_score"),
    })
    rules = {
        "customer_id": _missing("customer_id"),
        "policy_id": _missing("policy_id"),
        "risk_score": F.coalesce(F.col("risk_score") <= 0, F.lit(True)),
        "approval_status": _missing("approval_status"),
        "src_transaction_date": _missing("src_transaction_date"),
    }
    return Stage(rows, rules)


def silver_underwriting(bronze: DataFrame) -> DataFrame:
    """Silver underwriting: fingerprinted, score parsed, approval title-cased; scored and dated rows."""
    return (
        underwriting_stage(bronze).valid_rows()
        .withColumn("underwriting_uuid", record_uuid())
        .select(*[f.name for f in schemas.SILVER_UNDERWRITING.fields])
    )


# --- insurance dataset (second profile feed) --------------------------------

_DATASET_TRIMMED = ["customer_id", "name", "door_no", "street", "city", "state", "country", "risk_profile"]


def dataset_stage(bronze: DataFrame, as_of=config.DEFAULT_AS_OF) -> Stage:
    flat = parse_json_fields(bronze, schemas.DATASET_FIELDS, keep=["id", *_source_row(bronze)], valid_col=None)
    f = {c: F.col(c) for c in schemas.DATASET_FIELDS}
    rows = flat.select(
        F.col("id").cast("bigint").alias("id"),
        *[trim_text(f[c]).alias(c) for c in _DATASET_TRIMMED],
        parse_date(f["dob"], trim=True).alias("dob"),
        parse_int(f["age"]).alias("age"),
        parse_int(f["credit_score"]).alias("credit_score"),
        parse_int(f["claims_history"]).alias("claims_history"),
        parse_source_date(f["src_transaction_date"], trim=True).alias("src_transaction_date"),
        mask_hash_keep_suffix(f["dl_number"]).alias("dl_masked"),
        mask_hash_keep_suffix(f["aadhaar_number"]).alias("aadhaar_masked"),
        audit_timestamp(as_of).alias("received_at"),
        *_source_row(bronze),
    )
    rules = {
        "age": F.coalesce(F.col("age") <= 0, F.lit(True)),
        "credit_score": ~F.coalesce(
            F.col("credit_score").between(config.CREDIT_SCORE_MIN, config.CREDIT_SCORE_MAX), F.lit(False)),
        "claims_history": F.coalesce(F.col("claims_history") < 0, F.lit(True)),
    }
    return Stage(rows, rules)


def silver_insurance_dataset(bronze: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Silver dataset profiles: flattened, trimmed, typed, suffix-masked and range-checked.

    Clear identity numbers never leave this job.
    """
    return (
        dataset_stage(bronze, as_of).valid_rows()
        .withColumn("customer_uuid", record_uuid())
        .select(*[f.name for f in schemas.SILVER_DATASET.fields])
    )


# Job name -> (raw feed, stage builder taking the bronze table).
STAGES = {
    "silver_customer": ("raw_customers", customer_stage),
    "silver_identity": ("raw_customer_identity", identity_stage),
    "silver_policy": ("raw_policies", policy_stage),
    "silver_relation": ("raw_customer_policy_relation", relation_stage),
    "silver_claim": ("raw_claims", claim_stage),
    "silver_underwriting": ("raw_underwriting", underwriting_stage),
    "silver_insurance_dataset": ("raw_insurance_dataset", dataset_stage),
}

BUILDERS = {
    "silver_customer": silver_customer,
    "silver_identity": silver_identity,
    "silver_policy": silver_policy,
    "silver_relation": silver_relation,
    "silver_claim": silver_claim,
    "silver_underwriting": silver_underwriting,
    "silver_insurance_dataset": silver_insurance_dataset,
}
