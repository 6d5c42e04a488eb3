"""Customer-policy links deduplicated from a stream, latest source date winning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inscribe import schemas
from inscribe.plans import silver as S
from inscribe.sources.feeds import to_bronze
from inscribe.streaming.sources import feed_stream, run_to_end

_PAYLOAD = ["end_date", "status", "src_transaction_date", "received_at"]


def _best_link() -> "F.Column":
    """The link version that sorts first: latest source date, then end date, status, arrival ascending."""
    key = F.struct(
        (-F.unix_date("src_transaction_date")).alias("k0"),
        F.col("end_date").isNull().alias("k1"), F.col("end_date").alias("k2"),
        F.col("status").isNull().alias("k3"), F.col("status").alias("k4"),
        F.col("received_at").isNull().alias("k5"), F.col("received_at").alias("k6"),
        *[F.col(c).alias(c) for c in _PAYLOAD],
    )
    return F.min(key)


def stream_silver_relation(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                           pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep one row per (customer, policy, start date) from the link feed read as a stream.

    The state store holds the best version per link (order of arrival does
    not matter and no row is ever too late); every micro-batch publishes the
    maintained table.  A NULL arrival time becomes the batch's processing time.
    """
    bronze = to_bronze(feed_stream(spark, source_dir, "raw_customer_policy_relation", pattern,
                                   max_files_per_trigger), "raw_customer_policy_relation")
    stage = S.relation_stage(bronze.withColumn("received_at", F.coalesce("received_at", F.current_timestamp())))
    best = stage.valid_rows().groupBy(*S.RELATION_KEY).agg(_best_link().alias("b")).select(
        *S.RELATION_KEY, *[F.col(f"b.{c}").alias(c) for c in _PAYLOAD])

    def publish(batch: DataFrame, batch_id: int) -> None:
        from inscribe.functions.lineage import record_hash, record_uuid
        (batch.withColumn("record_uuid", record_uuid()).withColumn("record_hash_id", record_hash(S.RELATION_KEY))
         .select(*[f.name for f in schemas.SILVER_RELATION.fields])
         .write.mode("overwrite").parquet(table_path))

    run_to_end(best.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint))
    return spark.read.schema(schemas.SILVER_RELATION).parquet(table_path)
