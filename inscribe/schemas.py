"""Declared layouts of every table, raw to gold.

Raw text feeds carry their business columns as nullable strings plus the
arrival stamp ``received_at``; the two JSON feeds carry ``id``, the document
``data`` and ``received_at``.  Bronze is the same layout with every business
column as text.  The *declared raw types* are the typed layout the feeds are
specified with; ``conform_schema`` applies them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, DB, B, TS, NTZ = (
    T.StringType(), T.DateType(), T.IntegerType(), T.LongType(), T.DoubleType(),
    T.BooleanType(), T.TimestampType(), T.TimestampNTZType(),
)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Business columns of the five text feeds, in declared order.
CUSTOMER_COLUMNS = [
    "customer_id", "name", "dob", "dl_number", "aadhaar_number", "age", "door_no", "street", "city",
    "state", "country", "credit_score", "risk_profile", "claims_history", "src_transaction_date",
]
POLICY_COLUMNS = [
    "policy_id", "customer_id", "policy_type", "premium", "coverage_amount", "status", "src_transaction_date",
]
RELATION_COLUMNS = ["customer_id", "policy_id", "start_date", "end_date", "status", "src_transaction_date"]
CLAIM_COLUMNS = [
    "claim_id", "policy_id", "claim_amount", "date", "status", "investigation_required", "src_transaction_date",
]
UNDERWRITING_COLUMNS = ["customer_id", "policy_id", "risk_score", "approval_status", "src_transaction_date"]

# Top-level fields of the two JSON documents.
IDENTITY_FIELDS = ["customer_id", "aadhaar_number", "dl_number"]
DATASET_FIELDS = CUSTOMER_COLUMNS

# Raw feed name -> business columns (text feeds) ; JSON feeds have id/data.
TEXT_FEEDS = {
    "raw_customers": CUSTOMER_COLUMNS,
    "raw_policies": POLICY_COLUMNS,
    "raw_customer_policy_relation": RELATION_COLUMNS,
    "raw_claims": CLAIM_COLUMNS,
    "raw_underwriting": UNDERWRITING_COLUMNS,
}
JSON_FEEDS = ["raw_customer_identity", "raw_insurance_dataset"]
ALL_FEEDS = list(TEXT_FEEDS) + JSON_FEEDS


def feed_schema(feed: str) -> T.StructType:
    """The layout a raw feed file is read with."""
    if feed in TEXT_FEEDS:
        return struct(*[(c, S) for c in TEXT_FEEDS[feed]], ("received_at", TS))
    if feed in JSON_FEEDS:
        return struct(("id", L), ("data", S), ("received_at", TS))
    raise KeyError(feed)


def bronze_schema(feed: str) -> T.StructType:
    """Bronze layout: every business column as text, plus ``received_at``."""
    if feed in TEXT_FEEDS:
        return struct(*[(c, S) for c in TEXT_FEEDS[feed]], ("received_at", TS))
    return struct(("id", S), ("data", S), ("received_at", TS))


# Bronze table name of each raw feed.
BRONZE_TABLES = {
    "raw_customers": "bronze_customers",
    "raw_policies": "bronze_policies",
    "raw_customer_policy_relation": "bronze_customer_policy_relation",
    "raw_claims": "bronze_claims",
    "raw_underwriting": "bronze_underwriting",
    "raw_customer_identity": "bronze_customer_identity",
    "raw_insurance_dataset": "bronze_insurance_dataset",
}

# Declared raw types (the typed layout the feeds are specified with).
DECLARED_RAW = {
    "raw_customers": struct(
        ("customer_id", S), ("name", S), ("dob", D), ("dl_number", L), ("aadhaar_number", L), ("age", I),
        ("door_no", I), ("street", S), ("city", S), ("state", S), ("country", S), ("credit_score", I),
        ("risk_profile", S), ("claims_history", I), ("src_transaction_date", NTZ),
    ),
    "raw_policies": struct(
        ("policy_id", S), ("customer_id", S), ("policy_type", S), ("premium", S), ("coverage_amount", S),
        ("status", S), ("src_transaction_date", NTZ),
    ),
    "raw_claims": struct(
        ("claim_id", S), ("policy_id", S), ("claim_amount", S), ("date", D), ("status", S),
        ("investigation_required", S), ("src_transaction_date", NTZ),
    ),
    "raw_customer_policy_relation": struct(
        ("customer_id", S), ("policy_id", S), ("start_date", D), ("end_date", D), ("status", S),
        ("src_transaction_date", NTZ),
    ),
    "raw_underwriting": struct(
        ("customer_id", S), ("policy_id", S), ("risk_score", I), ("approval_status", S),
        ("src_transaction_date", NTZ),
    ),
}

# Silver layouts.
SILVER_CUSTOMER = struct(
    ("customer_id", S), ("name", S), ("dob", S), ("age", S), ("door_no", S), ("street", S), ("city", S),
    ("state", S), ("country", S), ("credit_score", S), ("risk_profile", S), ("claims_history", S),
    ("src_transaction_date", D), ("received_at", TS), ("customer_uuid", S), ("record_hash_id", S),
    ("masked_aadhaar", S), ("masked_dl", S),
)
SILVER_IDENTITY = struct(
    ("id", L), ("customer_id", S), ("masked_aadhaar_number", S), ("masked_dl_number", S),
    ("aadhaar_prefix_mask", S), ("dl_prefix_mask", S), ("received_at", TS), ("record_uuid", S),
    ("record_hash_id", S),
)
SILVER_POLICY = struct(
    ("policy_id", S), ("customer_id", S), ("policy_type", S), ("premium", DB), ("coverage_amount", DB),
    ("status", S), ("src_transaction_date", D), ("received_at", TS), ("policy_uuid", S), ("record_hash_id", S),
)
SILVER_RELATION = struct(
    ("customer_id", S), ("policy_id", S), ("start_date", D), ("end_date", D), ("status", S),
    ("src_transaction_date", D), ("received_at", TS), ("record_uuid", S), ("record_hash_id", S),
)
SILVER_CLAIM = struct(
    ("claim_id", S), ("claim_id_generated", B), ("policy_id", S), ("claim_amount", DB), ("date", D),
    ("status", S), ("investigation_required", B), ("src_transaction_date", D), ("received_at", TS),
    ("claim_uuid", S), ("record_uuid", S), ("record_hash_id", S),
)
SILVER_UNDERWRITING = struct(
    ("customer_id", S), ("policy_id", S), ("risk_score", DB), ("approval_status", S),
    ("src_transaction_date", D), ("received_at", TS), ("underwriting_uuid", S), ("record_hash_id", S),
)
SILVER_DATASET = struct(
    ("id", L), ("customer_id", S), ("name", S), ("dob", D), ("age", I), ("door_no", S), ("street", S),
    ("city", S), ("state", S), ("country", S), ("credit_score", I), ("risk_profile", S),
    ("claims_history", I), ("src_transaction_date", D), ("dl_masked", S), ("aadhaar_masked", S),
    ("received_at", TS), ("customer_uuid", S),
)

SILVER_SCHEMAS = {
    "silver_customer": SILVER_CUSTOMER,
    "silver_identity": SILVER_IDENTITY,
    "silver_policy": SILVER_POLICY,
    "silver_relation": SILVER_RELATION,
    "silver_claim": SILVER_CLAIM,
    "silver_underwriting": SILVER_UNDERWRITING,
    "silver_insurance_dataset": SILVER_DATASET,
}

# Random (per-run) columns of each silver table: never used to order or compare.
RANDOM_COLUMNS = {"customer_uuid", "record_uuid", "policy_uuid", "claim_uuid", "underwriting_uuid"}

GOLD_DETAIL = struct(
    ("customer_id", S), ("policy_id", S), ("claim_id", S), ("name", S), ("dob", S), ("masked_dl_number", S),
    ("masked_aadhaar_number", S), ("policy_type", S), ("premium", DB), ("coverage_amount", DB),
    ("policy_status", S), ("age", S), ("door_no", S), ("street", S), ("city", S), ("state", S), ("country", S),
    ("credit_score", I), ("policy_start_date", D), ("policy_end_date", D), ("relation_status", S),
    ("underwriting_risk_score", DB), ("approval_status", S), ("risk_profile", S), ("claims_history", I),
    ("investigation_required", B), ("claim_amount", DB), ("claim_date", D), ("claim_status", S),
    ("src_transaction_date", D), ("record_uuid", S), ("record_hash_id", S), ("ingested_at", TS),
)
GOLD_SUMMARY = struct(
    ("customer_id", S), ("policy_id", S), ("customer_name", S), ("dob", D), ("age", I), ("city", S),
    ("state", S), ("country", S), ("credit_score", I), ("risk_profile", S), ("claims_history", I),
    ("start_date", D), ("end_date", D), ("policy_duration", I), ("policy_status", S), ("policy_type", S),
    ("premium", DB), ("coverage_amount", DB), ("risk_score", DB), ("approval_status", S),
    ("ds_credit_score", I), ("ds_risk_profile", S), ("ds_claims_history", I), ("masked_aadhaar", S),
    ("masked_dl", S), ("record_uuid", S), ("record_hash_id", S), ("ingested_at", TS),
)
LINEAGE_COLUMNS = ("record_uuid", "record_hash_id", "ingested_at")
