"""Feed files read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inscribe import schemas
from inscribe.sources.feeds import feed_path


def feed_stream(spark: SparkSession, folder: str, feed: str, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw feed as a stream of Parquet files; new ones are picked up as they arrive.

    With a ``pattern`` these are the files in ``folder`` named like it.  Without
    one it is the feed's own table, a single file or a folder of files.
    """
    reader = spark.readStream.schema(schemas.feed_schema(feed))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if pattern:
        return reader.option("pathGlobFilter", pattern).parquet(folder)
    return reader.parquet(feed_path(folder, f"{{{feed}}}"))  # Spark streams a single file only by a path with a choice


def run_to_end(writer, path: str | None = None):
    """Start a stream that processes everything available, then stops; waits for it."""
    query = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
