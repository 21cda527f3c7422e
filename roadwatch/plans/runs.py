"""Run-based average-speed check over segments 52 to 56.

Per (vid, dir), in time order, a *run* is a maximal stretch of consecutive
reports inside the zone; the next report outside it (or with no segment)
closes the run and is when the run is judged.  Runs with no closing report
give nothing.  The check uses the reported speeds: integer sum over the count,
truncated toward zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.columns import segment_bit, truncated_mean
from roadwatch.operators.sequences import DEFAULT_CHUNK_SECONDS, closed_runs, time_chunk
from roadwatch.schema import (
    AVG_SPEED_LIMIT_MPH,
    RUN_MIN_REPORTS,
    VEHICLE_KEY,
    ZONE_FIRST_SEG,
    ZONE_LAST_SEG,
)
from roadwatch.sources import tables

RUN_FINE_COLUMNS = ("time1", "time2", "vid", "xway", "dir", "avg_speed")


def _run_totals(
    reports: DataFrame,
    tie: Sequence[Column],
    first_seg: int,
    last_seg: int,
    chunk_width_s: int,
) -> DataFrame:
    rows = reports.where(F.col("speed").isNotNull())
    zone = list(range(first_seg, last_seg + 1))
    runs = closed_runs(
        rows,
        VEHICLE_KEY,
        ["time_s", *tie],
        F.col("seg").isin(zone),
        time_chunk(F.col("time_s"), chunk_width_s),
        aggs=[
            ("time1", "min", F.col("time_s")),
            ("speed_sum", "sum", F.col("speed").cast("long")),
            ("seg_mask", "bit_or", segment_bit(F.col("seg"), first_seg)),
        ],
        closing={"time2": F.col("time_s"), "xway": F.col("xway")},
    )
    return runs.select(
        "time1",
        "time2",
        "vid",
        "xway",
        "dir",
        F.col("n_inside").alias("n_reports"),
        "speed_sum",
        truncated_mean(F.col("speed_sum"), F.col("n_inside")).alias("avg_speed"),
        "seg_mask",
    )


def zone_runs(
    reports: DataFrame,
    tie: Sequence[Column | str] = ("seq",),
    first_seg: int = ZONE_FIRST_SEG,
    last_seg: int = ZONE_LAST_SEG,
    chunk_width_s: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Every closed zone run: time1, time2 (closing report), vid, xway (closing),
    dir, n_reports, speed_sum, avg_speed (truncated mean).  Null-speed reports
    are ignored."""
    return _run_totals(reports, tie, first_seg, last_seg, chunk_width_s).drop("seg_mask")


def zone_run_fines(
    reports: DataFrame,
    tie: Sequence[Column | str] = ("seq",),
    min_reports: int = RUN_MIN_REPORTS,
    min_avg_mph: int = AVG_SPEED_LIMIT_MPH,
) -> DataFrame:
    """Closed runs of at least ``min_reports`` reports with truncated mean above the limit."""
    runs = _run_totals(reports, tie, ZONE_FIRST_SEG, ZONE_LAST_SEG, DEFAULT_CHUNK_SECONDS)
    return runs.where(
        (F.col("n_reports") >= min_reports) & (F.col("avg_speed") > min_avg_mph)
    ).select(*RUN_FINE_COLUMNS)


def zone_run_fines_by_segments(
    reports: DataFrame,
    tie: Sequence[Column | str] = ("seq",),
    min_avg_mph: int = AVG_SPEED_LIMIT_MPH,
) -> DataFrame:
    """Closed runs that saw every zone segment, truncated mean above the limit."""
    full = (1 << (ZONE_LAST_SEG - ZONE_FIRST_SEG + 1)) - 1
    runs = _run_totals(reports, tie, ZONE_FIRST_SEG, ZONE_LAST_SEG, DEFAULT_CHUNK_SECONDS)
    return runs.where(
        (F.col("seg_mask") == full) & (F.col("avg_speed") > min_avg_mph)
    ).select(*RUN_FINE_COLUMNS)


def zone_runs_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return zone_runs(tables.position_reports(spark, folder))


def zone_run_fines_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return zone_run_fines(tables.position_reports(spark, folder))


def zone_run_fines_by_segments_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return zone_run_fines_by_segments(tables.position_reports(spark, folder))


# The same reports stated in SQL over a ``position_reports`` view, for tests:
# a report's run is the number of outside reports before it, so the closing
# report falls in the run it closes.
_ZONE_RUN_TOTALS_SQL = """
WITH r AS (
  SELECT *, coalesce(seg BETWEEN 52 AND 56, false) AS inside
  FROM position_reports WHERE speed IS NOT NULL
), n AS (
  SELECT *, coalesce(sum(CASE WHEN inside THEN 0 ELSE 1 END) OVER (
              PARTITION BY vid, dir ORDER BY time_s, seq
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
  FROM r
), g AS (
  SELECT vid, dir, run,
         min(time_s) FILTER (WHERE inside) AS time1,
         max(time_s) FILTER (WHERE NOT inside) AS time2,
         max(xway) FILTER (WHERE NOT inside) AS xway,
         count(*) FILTER (WHERE inside) AS n_reports,
         sum(CAST(speed AS BIGINT)) FILTER (WHERE inside) AS speed_sum,
         count(DISTINCT seg) FILTER (WHERE inside) AS n_segs,
         count(*) FILTER (WHERE NOT inside) AS n_close
  FROM n GROUP BY vid, dir, run
)
SELECT time1, time2, vid, xway, dir, n_reports, speed_sum,
       CAST(trunc(speed_sum / n_reports) AS INTEGER) AS avg_speed, n_segs
FROM g WHERE n_close = 1 AND n_reports > 0
"""

ZONE_RUNS_SQL = f"""
SELECT time1, time2, vid, xway, dir, n_reports, speed_sum, avg_speed
FROM ({_ZONE_RUN_TOTALS_SQL})
"""

ZONE_RUN_FINES_SQL = f"""
SELECT time1, time2, vid, xway, dir, avg_speed FROM ({_ZONE_RUN_TOTALS_SQL})
WHERE n_reports >= 5 AND avg_speed > 60
"""

ZONE_RUN_FINES_BY_SEGMENTS_SQL = f"""
SELECT time1, time2, vid, xway, dir, avg_speed FROM ({_ZONE_RUN_TOTALS_SQL})
WHERE n_segs = 5 AND avg_speed > 60
"""
