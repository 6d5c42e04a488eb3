"""Per-day share of customer records without a credit score, from the customer feed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inscribe import config
from inscribe.streaming.sources import feed_stream, run_to_end


def stream_customer_null_monitor(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                                 threshold: float = config.CREDIT_SCORE_NULL_RATE_THRESHOLD,
                                 pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """UTC-day windows of arrival time: rows, rows without a credit score, share and alert.

    No watermark: late rows still count towards their day.  The state is one
    row per day, so it stays small however long the stream runs.
    """
    stream = feed_stream(spark, source_dir, "raw_customers", pattern, max_files_per_trigger)
    per_day = stream.filter(F.col("received_at").isNotNull()).groupBy(F.window("received_at", "1 day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("credit_score").isNull()).alias("null_scores"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("window.start").alias("window_start"), "rows", "null_scores").write.mode(
            "overwrite").parquet(table_path)

    run_to_end(per_day.writeStream.outputMode("complete").foreachBatch(publish)
               .option("checkpointLocation", checkpoint))
    share = F.col("null_scores") / F.col("rows")
    return spark.read.parquet(table_path).select(
        "window_start", "rows", "null_scores", share.alias("null_share"), (share > threshold).alias("alert"))
