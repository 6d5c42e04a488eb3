"""Layer builders: silver and gold tables computed from a folder of raw feeds.

``silver_from_raw`` reads each feed with its declared schema, puts it in
bronze layout (keeping the arrival stamp it carried) and applies its silver
job; ``silver_from_bronze`` does the same from landed bronze tables.  Both
return lazy DataFrames, so a report that needs two silver tables scans only
those two feeds and only the columns it uses.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from inscribe import config
from inscribe.plans import silver as S
from inscribe.plans.bronze import read_bronze
from inscribe.sources.feeds import read_bronze_of


class LazyTables(Mapping):
    """A read-only mapping whose values are built on first access."""

    def __init__(self, builders):
        self._builders = dict(builders)
        self._built: dict = {}

    def __getitem__(self, key):
        if key not in self._built:
            self._built[key] = self._builders[key]()
        return self._built[key]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self):
        return len(self._builders)


def _silver(bronze_of, as_of) -> LazyTables:
    def job(name):
        feed, _ = S.STAGES[name]
        build = S.BUILDERS[name]
        if name in ("silver_relation", "silver_claim", "silver_insurance_dataset"):
            return lambda: build(bronze_of(feed), as_of=as_of)
        return lambda: build(bronze_of(feed))
    return LazyTables({name: job(name) for name in S.BUILDERS})


def silver_from_raw(spark: SparkSession, raw_dir: str, as_of=config.DEFAULT_AS_OF) -> LazyTables:
    """The seven silver tables, built lazily from the raw feeds in ``raw_dir``."""
    return _silver(lambda feed: read_bronze_of(spark, raw_dir, feed), as_of)


def silver_from_bronze(spark: SparkSession, bronze_dir: str, as_of=config.DEFAULT_AS_OF) -> LazyTables:
    """The seven silver tables, built lazily from landed bronze tables."""
    return _silver(lambda feed: read_bronze(spark, bronze_dir, feed), as_of)


def stage_from_raw(spark: SparkSession, raw_dir: str, job: str, as_of=config.DEFAULT_AS_OF,
                   keep_source: bool = False) -> S.Stage:
    """The parsed rows and validation rules of one silver job over a raw feed.

    With ``keep_source`` the rows also carry the row they came from, identity numbers masked.
    """
    feed, build = S.STAGES[job]
    bronze = read_bronze_of(spark, raw_dir, feed)
    if keep_source:
        bronze = S.with_source_row(bronze)
    if job in ("silver_relation", "silver_claim", "silver_insurance_dataset"):
        return build(bronze, as_of=as_of)
    return build(bronze)


def read_silver(spark: SparkSession, silver_dir: str) -> dict[str, DataFrame]:
    """Written silver tables, each read with its declared schema."""
    from inscribe.schemas import SILVER_SCHEMAS
    return {
        name: spark.read.schema(schema).parquet(f"{silver_dir.rstrip('/')}/{name}")
        for name, schema in SILVER_SCHEMAS.items()
    }


def write_silver(spark: SparkSession, bronze_dir: str, silver_dir: str, job: str, as_of=config.DEFAULT_AS_OF) -> dict:
    """Run one silver job from its landed bronze table, replace the silver table and report its counts.

    Rows read and rows written are counted from the two Parquet tables after
    the write (footer metadata, no second pass over the data); for every job
    but the link job, which also deduplicates, rows written equal rows passing
    validation.
    """
    import logging

    feed, _ = S.STAGES[job]
    bronze = read_bronze(spark, bronze_dir, feed)
    build = S.BUILDERS[job]
    out = build(bronze, as_of=as_of) if job in ("silver_relation", "silver_claim", "silver_insurance_dataset") \
        else build(bronze)
    path = f"{silver_dir.rstrip('/')}/{job}"
    out.write.mode("overwrite").parquet(path)
    counts = {"job_name": job, "rows_in": bronze.count(), "rows_out": spark.read.parquet(path).count()}
    logging.getLogger(__name__).info("%(job_name)s: %(rows_in)d rows read, %(rows_out)d written", counts)
    return counts
