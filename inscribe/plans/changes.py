"""Change capture between two customer loads and the upsert of the current state."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inscribe import config
from inscribe.plans import silver as S
from inscribe.plans.gold import _reduce_latest
from inscribe.session import remove_folder, run_folder
from inscribe.sources.feeds import read_bronze_of

COMPARED = ["name", "dob", "age", "door_no", "street", "city", "state", "country", "credit_score", "risk_profile",
            "claims_history", "masked_aadhaar", "masked_dl"]


def current_state(silver_customers: DataFrame) -> DataFrame:
    """Latest silver record per customer id (ties by the other columns ascending)."""
    return _reduce_latest(silver_customers, ["customer_id"])


def classify_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each customer of ``after``: new, changed (any compared field differs, NULL equal only to NULL) or unchanged."""
    a = before.select("customer_id", *[F.col(c).alias(f"_a_{c}") for c in COMPARED]).withColumn("_in_a", F.lit(True))
    joined = after.join(a, "customer_id", "left")
    same = F.lit(True)
    for c in COMPARED:
        same = same & F.col(c).eqNullSafe(F.col(f"_a_{c}"))
    kind = F.when(F.col("_in_a").isNull(), "new").when(same, "unchanged").otherwise("changed")
    return joined.select("customer_id", kind.alias("change_type"), "src_transaction_date")


def upsert_state(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per customer in either state, the version with the later source date (``after`` on ties)."""
    b = after.withColumn("_side", F.lit(1))
    a = before.withColumn("_side", F.lit(0))
    both = a.unionByName(b)
    from inscribe.operators.relational import keep_first
    order = [F.col("src_transaction_date").desc_nulls_last(), F.col("_side").desc()]
    return keep_first(both, ["customer_id"], order).drop("_side")


def customer_change_capture(spark: SparkSession, raw_dir: str, split: _dt.datetime, state_dir: str) -> DataFrame:
    """Split the customer feed at ``split`` into an earlier and a later load, classify and upsert.

    Rows without an arrival time belong to neither load.  ``state_dir/current``
    first holds the earlier load's state and in the end the merged one; the changes
    are kept in ``state_dir/changes``.  The merged state is complete in a folder of
    its own before it replaces the table.
    """
    raw = read_bronze_of(spark, raw_dir, "raw_customers").filter(F.col("received_at").isNotNull())
    split_ts = F.lit(config.as_timestamp(split))
    state_a = current_state(S.silver_customer(raw.filter(F.col("received_at") < split_ts)))
    state_b = current_state(S.silver_customer(raw.filter(F.col("received_at") >= split_ts)))
    state_a.write.mode("overwrite").parquet(f"{state_dir}/current")
    a_written = spark.read.schema(state_a.schema).parquet(f"{state_dir}/current")
    changes = classify_changes(a_written, state_b)
    changes.write.mode("overwrite").parquet(f"{state_dir}/changes")
    merged = f"{state_dir}/merged_{uuid.uuid4().hex}"
    upsert_state(a_written, state_b).write.parquet(merged)
    spark.read.schema(state_a.schema).parquet(merged).write.mode("overwrite").parquet(f"{state_dir}/current")
    remove_folder(spark, merged)
    return spark.read.schema(changes.schema).parquet(f"{state_dir}/changes")


LOAD_SPLIT = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)


def customer_change_capture_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customer_change_capture(spark, raw_dir, LOAD_SPLIT, run_folder(spark, "customer_state"))
