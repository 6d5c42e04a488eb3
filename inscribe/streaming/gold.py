"""Gold summary kept current while the six silver inputs arrive as streams.

The six feeds are read as one stream (a union by column name, tagged with
the feed), so micro-batches are processed one after another.  Each batch:

1. appends its valid silver rows to ``silver/<table>/batch=<id>``;
2. finds the customers it affects: the customer ids of its customer,
   identity, dataset, link and underwriting rows, plus every customer linked
   to a policy it carries;
3. rebuilds the gold summary rows of just those customers from all silver
   rows received so far (the rebuild reduces versions itself, so silver can
   stay append-only); and
4. publishes ``gold/batch=<id>``: the previous snapshot without the affected
   customers, plus the rebuilt rows.

Every write of a batch goes to folders named by its batch id, so a replayed
batch overwrites its own output and a restart continues from the checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inscribe import schemas
from inscribe.plans import gold as G
from inscribe.plans import silver as S
from inscribe.session import path_exists
from inscribe.sources.feeds import to_bronze
from inscribe.streaming.sources import feed_stream, run_to_end

FEED_TABLES = {
    "raw_customers": "silver_customer",
    "raw_customer_identity": "silver_identity",
    "raw_policies": "silver_policy",
    "raw_customer_policy_relation": "silver_relation",
    "raw_underwriting": "silver_underwriting",
    "raw_insurance_dataset": "silver_insurance_dataset",
}

OUTPUT = ["customer_id", "policy_id", "customer_name", "credit_score", "policy_status", "policy_type", "premium",
          "risk_score", "ds_credit_score", "record_hash_id"]


def _silver_rows(feed: str, bronze: DataFrame, as_of) -> DataFrame:
    """Valid silver rows of one feed, without deduplication (the gold rebuild reduces versions)."""
    if feed == "raw_customer_policy_relation":
        from inscribe.functions.lineage import record_hash, record_uuid
        valid = S.relation_stage(bronze, as_of).valid_rows()
        return valid.withColumn("record_uuid", record_uuid()).withColumn(
            "record_hash_id", record_hash(S.RELATION_KEY)).select(*[f.name for f in schemas.SILVER_RELATION.fields])
    build = S.BUILDERS[FEED_TABLES[feed]]
    return build(bronze, as_of=as_of) if feed == "raw_insurance_dataset" else build(bronze)


def _latest_snapshot(spark: SparkSession, gold_dir: str, before: int) -> DataFrame | None:
    if not path_exists(spark, gold_dir):
        return None
    # The schema is declared, because a stop during the first write leaves a folder without files.
    columns = T.StructType([*schemas.GOLD_SUMMARY.fields, T.StructField("batch", T.LongType())])
    snaps = spark.read.schema(columns).parquet(gold_dir).filter(F.col("batch") < before)
    last = snaps.agg(F.max("batch")).first()[0]
    return None if last is None else snaps.filter(F.col("batch") == last).drop("batch")


def stream_gold_summary_refresh(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                                patterns: dict[str, str] | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the gold summary from the six customer/policy feeds read as streams; returns the final table."""
    patterns = patterns or {}
    streams = [
        feed_stream(spark, source_dir, feed, patterns.get(feed), max_files_per_trigger)
        .select(F.lit(feed).alias("_feed"), "*")
        for feed in FEED_TABLES
    ]
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
    silver_dir, gold_dir = f"{out_dir}/silver", f"{out_dir}/gold"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        as_of = F.current_timestamp()
        for feed, table in FEED_TABLES.items():
            cols = [f.name for f in schemas.feed_schema(feed).fields]
            rows = batch.filter(F.col("_feed") == feed).select(*cols)
            _silver_rows(feed, to_bronze(rows, feed), as_of).write.mode("overwrite").parquet(
                f"{silver_dir}/{table}/batch={batch_id}")
        silver = {
            t: spark.read.schema(schemas.SILVER_SCHEMAS[t]).parquet(f"{silver_dir}/{t}")
            for t in FEED_TABLES.values()
        }
        this = {t: spark.read.schema(schemas.SILVER_SCHEMAS[t]).parquet(f"{silver_dir}/{t}/batch={batch_id}")
                for t in FEED_TABLES.values()}
        touched_policies = this["silver_policy"].select("policy_id").distinct()
        affected = reduce(DataFrame.unionByName, [
            this[t].select("customer_id") for t in
            ("silver_customer", "silver_identity", "silver_relation", "silver_underwriting", "silver_insurance_dataset")
        ] + [silver["silver_relation"].join(touched_policies, "policy_id", "left_semi").select("customer_id")]
        ).filter(F.col("customer_id").isNotNull()).distinct().persist()
        scoped = {t: silver[t].join(affected, "customer_id", "left_semi") for t in FEED_TABLES.values()
                  if t != "silver_policy"}
        scoped["silver_policy"] = silver["silver_policy"].join(
            scoped["silver_relation"].select("policy_id").distinct(), "policy_id", "left_semi")
        rebuilt = G.gold_summary(scoped, as_of)
        previous = _latest_snapshot(spark, gold_dir, batch_id)
        current = rebuilt if previous is None else previous.join(affected, "customer_id", "left_anti").unionByName(
            rebuilt)
        current.write.mode("overwrite").parquet(f"{gold_dir}/batch={batch_id}")
        affected.unpersist()
        batch.unpersist()

    run_to_end(unioned.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint))
    final = _latest_snapshot(spark, gold_dir, 1 << 62)
    if final is None:
        return spark.createDataFrame([], schemas.GOLD_SUMMARY).select(*OUTPUT)
    return final.select(*OUTPUT)
