"""Stream sources: the typed report feed and the landed-line feed.

Both feeds are folders into which landings arrive in arrival order, each
landing a subfolder of Parquet files; the Structured Streaming file source
picks them up oldest first, so a micro-batch never holds reports that arrived
before those of an earlier batch.

A bounded replay (a backfill, or a day's files re-run) ends with an
*end-of-feed marker*: one row whose key is null - the feed never carries a
null vehicle id or line id - and whose arrival time is far in the future.  It
moves the arrival watermark past every open session, so the stream emits what
it still holds, the way a batch job does at the end of its input.  Every
stream job ignores the marker row itself.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.schema import FEED_SCHEMA

# Landed lines with the columns of the file that holds them.
LINE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("line_id", T.LongType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Arrival time of the end-of-feed marker: far past any real arrival, and
# within the range of nanosecond timestamps that Arrow batches are read into.
END_OF_FEED_AT = datetime(2200, 1, 1, tzinfo=timezone.utc)


def read_report_feed(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The typed report feed as a stream (seq, eight fields, arrived_at)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(f"{folder.rstrip('/')}/*")


def read_line_feed(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed lines as a stream (file_id, file_name, landed_at, line_id, line_no, line)."""
    reader = spark.readStream.schema(LINE_FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(f"{folder.rstrip('/')}/*")


def is_report_marker() -> Column:
    return F.col("vid").isNull()


def is_line_marker() -> Column:
    return F.col("line_id").isNull()


def end_of_report_feed(spark: SparkSession) -> DataFrame:
    """The one-row end-of-feed marker of the typed report feed."""
    row = {name: None for name in FEED_SCHEMA.fieldNames()}
    row["arrived_at"] = END_OF_FEED_AT
    return spark.createDataFrame([row], FEED_SCHEMA)


def end_of_line_feed(spark: SparkSession) -> DataFrame:
    """The one-row end-of-feed marker of the landed-line feed."""
    row = {name: None for name in LINE_FEED_SCHEMA.fieldNames()}
    row["landed_at"] = END_OF_FEED_AT
    return spark.createDataFrame([row], LINE_FEED_SCHEMA)


def write_end_of_feed(marker: DataFrame, folder: str, name: str = "end-of-feed") -> None:
    """Land the end-of-feed marker as the last file of a feed folder."""
    marker.coalesce(1).write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}")
