"""Feed quality: repeated deliveries, incomplete reports and arrival disorder.

The typed feed delivers some reports more than once - a unit re-sends a report
later with a new ``seq``, or the feed redelivers a row exactly - and delivers
reports out of time order.  These jobs measure that, and give a de-duplicated
feed for jobs that must not count repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.functions.columns import delivery_order, delivery_seq, delivery_time
from roadwatch.operators.sequences import DEFAULT_CHUNK_SECONDS, greatest_before, time_chunk
from roadwatch.schema import REPORT_FIELDS, VEHICLE_KEY
from roadwatch.sources import tables

# Chunk width for arrival time: the running maximum is computed per hour of
# arrival, then carried across hours.
ARRIVAL_CHUNK_SECONDS = 3600


def dedup_reports(reports: DataFrame) -> DataFrame:
    """One row per distinct report (eight fields, null equal to null).

    Keeps seq and arrived_at of the earliest delivery: least arrived_at, ties
    by least seq.  Idempotent: running it on its own output changes nothing.
    """
    first = F.min(delivery_order(F.col("arrived_at"), F.col("seq"))).alias("_first")
    return reports.groupBy(*REPORT_FIELDS).agg(first).select(
        delivery_seq(F.col("_first")).alias("seq"),
        *REPORT_FIELDS,
        delivery_time(F.col("_first")).alias("arrived_at"),
    )


def repeated_reports(reports: DataFrame) -> DataFrame:
    """Reports seen more than once: the eight fields, n_rows, n_deliveries
    (distinct seq; 1 means exact redeliveries only), first_arrived_at."""
    return (
        reports.groupBy(*REPORT_FIELDS)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("seq").alias("n_deliveries"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
        .where(F.col("n_rows") >= 2)
    )


def incomplete_reports(reports: DataFrame) -> DataFrame:
    """Rows with a null report field: seq, time_s, vid and the null fields' names."""
    names = F.array_compact(
        F.array(*[F.when(F.col(name).isNull(), F.lit(name)) for name in REPORT_FIELDS])
    )
    any_null = F.lit(False)
    for name in REPORT_FIELDS:
        any_null = any_null | F.col(name).isNull()
    return reports.where(any_null).select("seq", "time_s", "vid", names.alias("null_fields"))


def late_reports(reports: DataFrame, chunk_width_s: int = ARRIVAL_CHUNK_SECONDS) -> DataFrame:
    """Reports that arrive after a later-timed report of their vehicle and direction.

    Per (vid, dir) in arrival order (arrived_at, then seq), a row is late when
    its time_s is below the greatest time_s of strictly earlier rows;
    lead_time_s is that greatest time and lateness_s the difference.
    """
    marked = greatest_before(
        reports,
        VEHICLE_KEY,
        [F.col("arrived_at"), F.col("seq")],
        F.col("time_s"),
        time_chunk(F.unix_seconds(F.col("arrived_at")), chunk_width_s),
        "lead_time_s",
    )
    return marked.where(F.col("time_s") < F.col("lead_time_s")).select(
        "seq",
        "vid",
        "dir",
        "time_s",
        "arrived_at",
        "lead_time_s",
        (F.col("lead_time_s") - F.col("time_s")).alias("lateness_s"),
    )


def dedup_reports_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_reports(tables.position_reports(spark, folder))


def repeated_reports_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_reports(tables.position_reports(spark, folder))


def incomplete_reports_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return incomplete_reports(tables.position_reports(spark, folder))


def late_reports_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return late_reports(tables.position_reports(spark, folder))


def hot_key_chunk_stats(reports: DataFrame, chunk_width_s: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Rows per vehicle and direction in each time chunk, to size ``chunk_width_s`` for the hottest key.

    Columns: vid, dir, chunk_start_s (a multiple of the width), n_rows, and
    key_rows, the key's rows in all chunks.  Every report counts.
    """
    if not isinstance(chunk_width_s, int) or chunk_width_s <= 0:
        raise ValueError(f"chunk_width_s must be a positive whole number, not {chunk_width_s!r}")
    start = (time_chunk(F.col("time_s"), chunk_width_s) * F.lit(chunk_width_s)).alias("chunk_start_s")
    chunks = reports.groupBy(*VEHICLE_KEY, start).agg(F.count(F.lit(1)).alias("n_rows"))
    return chunks.withColumn("key_rows", F.sum("n_rows").over(Window.partitionBy(*VEHICLE_KEY)))


def hot_key_chunk_stats_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return hot_key_chunk_stats(tables.position_reports(spark, folder))


# The same jobs stated in SQL over a ``position_reports`` view, for tests.
DEDUP_REPORTS_SQL = """
SELECT arg_min(seq, (arrived_at, seq)) AS seq, time_s, vid, speed, xway, lane, dir, seg, pos,
       min(arrived_at) AS arrived_at
FROM position_reports
GROUP BY time_s, vid, speed, xway, lane, dir, seg, pos
"""

REPEATED_REPORTS_SQL = """
SELECT time_s, vid, speed, xway, lane, dir, seg, pos, count(*) AS n_rows,
       count(DISTINCT seq) AS n_deliveries, min(arrived_at) AS first_arrived_at
FROM position_reports
GROUP BY time_s, vid, speed, xway, lane, dir, seg, pos
HAVING count(*) >= 2
"""

INCOMPLETE_REPORTS_SQL = """
SELECT seq, time_s, vid,
       list_filter([CASE WHEN time_s IS NULL THEN 'time_s' END,
                    CASE WHEN vid IS NULL THEN 'vid' END,
                    CASE WHEN speed IS NULL THEN 'speed' END,
                    CASE WHEN xway IS NULL THEN 'xway' END,
                    CASE WHEN lane IS NULL THEN 'lane' END,
                    CASE WHEN dir IS NULL THEN 'dir' END,
                    CASE WHEN seg IS NULL THEN 'seg' END,
                    CASE WHEN pos IS NULL THEN 'pos' END], lambda x: x IS NOT NULL) AS null_fields
FROM position_reports
WHERE time_s IS NULL OR vid IS NULL OR speed IS NULL OR xway IS NULL OR lane IS NULL
   OR dir IS NULL OR seg IS NULL OR pos IS NULL
"""

LATE_REPORTS_SQL = """
WITH n AS (
  SELECT *, max(time_s) OVER (PARTITION BY vid, dir ORDER BY arrived_at, seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lead_time_s
  FROM position_reports
)
SELECT seq, vid, dir, time_s, arrived_at, lead_time_s, lead_time_s - time_s AS lateness_s
FROM n WHERE time_s < lead_time_s
"""

HOT_KEY_CHUNK_STATS_SQL = """
WITH chunks AS (
  SELECT vid, dir, CAST(floor(time_s / 3600.0) AS BIGINT) * 3600 AS chunk_start_s, count(*) AS n_rows
  FROM position_reports GROUP BY ALL
)
SELECT *, CAST(sum(n_rows) OVER (PARTITION BY vid, dir) AS BIGINT) AS key_rows FROM chunks
"""
