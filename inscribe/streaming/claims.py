"""Claims as a stream: landing, silver cleaning and the high-claim alert."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inscribe import config, schemas
from inscribe.plans import silver as S
from inscribe.plans.gold import summary_inputs
from inscribe.plans.layers import silver_from_raw
from inscribe.operators.relational import keep_first
from inscribe.session import path_exists, run_folder
from inscribe.sources.feeds import to_bronze
from inscribe.streaming.sources import feed_stream, run_to_end

log = logging.getLogger(__name__)


def stream_land_claims(spark: SparkSession, source_dir: str, bronze_path: str, checkpoint: str,
                       pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the claims feed to bronze as it arrives; ``received_at`` is the batch's landing time."""
    stream = feed_stream(spark, source_dir, "raw_claims", pattern, max_files_per_trigger)
    landed = to_bronze(stream, "raw_claims").withColumn("received_at", F.current_timestamp())
    run_to_end(landed.writeStream.format("parquet").option("checkpointLocation", checkpoint), bronze_path)
    return spark.read.schema(schemas.bronze_schema("raw_claims")).parquet(bronze_path)


def stream_silver_claims(spark: SparkSession, source_dir: str, silver_path: str, checkpoint: str,
                         pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append valid cleaned claims to silver as the feed arrives (``received_at`` = batch time)."""
    stream = to_bronze(feed_stream(spark, source_dir, "raw_claims", pattern, max_files_per_trigger), "raw_claims")
    cleaned = S.silver_claim(stream).withColumn("received_at", F.current_timestamp())
    run_to_end(cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint), silver_path)
    return spark.read.schema(schemas.SILVER_CLAIM).parquet(silver_path)


def stream_claim_alerts(spark: SparkSession, source_dir: str, policies: DataFrame, out_dir: str, checkpoint: str,
                        limit: int = config.HIGH_CLAIM_LIMIT, pattern: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert once per customer whose running claim count passes ``limit``.

    ``policies`` (one row per policy id with its owner) is read in full before
    the stream starts.  Running counts per customer live in the stream's state
    store; each micro-batch writes the counts it changed to
    ``counts/batch=<id>`` and the new alerts to ``alerts/batch=<id>``, both
    overwritten if the batch is replayed.
    """
    owners_dir = run_folder(spark, "claim_alert_policies")
    policies.select("policy_id", "customer_id").write.parquet(owners_dir)
    owners = spark.read.schema("policy_id string, customer_id string").parquet(owners_dir)
    claims = S.silver_claim(to_bronze(feed_stream(spark, source_dir, "raw_claims", pattern, max_files_per_trigger),
                                      "raw_claims"))
    counts = claims.select("policy_id").join(owners, "policy_id", "inner").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("claim_count"))
    alerts_dir, counts_dir = f"{out_dir}/alerts", f"{out_dir}/counts"
    # Declared, because a stop during the first write leaves a folder without files.
    alert_columns = "customer_id string, first_alert_batch_claims bigint, batch bigint"
    count_columns = "customer_id string, claim_count bigint, batch bigint"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{counts_dir}/batch={batch_id}")
        crossed = batch.filter(F.col("claim_count") > limit)
        if path_exists(spark, alerts_dir):
            earlier = spark.read.schema(alert_columns).parquet(alerts_dir).filter(F.col("batch") < batch_id).select("customer_id")
            crossed = crossed.join(earlier, "customer_id", "left_anti")
        fresh = crossed.select("customer_id", F.col("claim_count").alias("first_alert_batch_claims"))
        fresh.write.mode("overwrite").parquet(f"{alerts_dir}/batch={batch_id}")
        n = spark.read.schema(fresh.schema).parquet(f"{alerts_dir}/batch={batch_id}").count()
        if n:
            log.warning("high-claim alert: %d customer(s) passed %d claims in batch %d", n, limit, batch_id)

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint))
    latest = keep_first(spark.read.schema(count_columns).parquet(counts_dir), ["customer_id"], [F.col("batch").desc()])
    alerts = spark.read.schema(alert_columns).parquet(alerts_dir).select("customer_id", "first_alert_batch_claims")
    return alerts.join(latest.select("customer_id", "claim_count"), "customer_id").select(
        "customer_id", F.col("claim_count").cast("bigint"), F.col("first_alert_batch_claims").cast("bigint"))


def latest_policies_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver policies reduced to one row per policy id, as the alert attributes claims."""
    return summary_inputs(silver_from_raw(spark, raw_dir))["policies"]
