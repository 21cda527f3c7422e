"""Stopped vehicles: four successive zero-speed reports at one position.

A vehicle's reports are taken per (vid, dir) - the highway is not part of the
key - in time order, ties broken by a tie-break column (``seq`` for the typed
feed, arrival order for landed files).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.sequences import (
    DEFAULT_CHUNK_SECONDS,
    equal_value_blocks,
    repeated_values,
    time_chunk,
)
from roadwatch.schema import REPORT_FIELDS, STOP_REPORTS, VEHICLE_KEY
from roadwatch.sources import tables

ACCIDENT_COLUMNS = ("time1", "time2", "vid", "xway", "seg", "dir", "pos")


def _order(tie: Sequence[Column]) -> list[Column]:
    return ["time_s", *tie]


def accidents(
    reports: DataFrame,
    tie: Sequence[Column | str] = ("seq",),
    n: int = STOP_REPORTS,
    strict: bool = False,
    chunk_width_s: int = DEFAULT_CHUNK_SECONDS,
    versions: Sequence[str] = (),
) -> DataFrame:
    """One row each time a vehicle's last ``n`` zero-speed reports share a position.

    Default: only zero-speed reports are looked at (null speed is not zero), so
    moving reports, pauses and highway changes in between are ignored.  With
    ``strict`` every report counts and a moving or null-speed report breaks
    the run.  A stop of m reports gives m - n + 1 overlapping rows; repeated
    reports count separately.  time1 is the time of the oldest of the n
    reports; xway, seg come from the newest.  Reports that differ in the
    ``versions`` columns never meet; these columns are returned too.
    """
    stopped = F.col("speed") == 0
    if strict:
        rows, value = reports, F.when(stopped, F.col("pos"))
    else:
        rows, value = reports.where(stopped), F.col("pos")
    out = repeated_values(
        rows,
        [*VEHICLE_KEY, *versions],
        _order(tie),
        value,
        n,
        time_chunk(F.col("time_s"), chunk_width_s),
        oldest={"time1": F.col("time_s")},
    )
    return out.select(
        F.col("time1").cast("int"), F.col("time_s").alias("time2"), "vid", "xway", "seg", "dir", "pos",
        *versions,
    )


def accidents_strict(reports: DataFrame, tie: Sequence[Column | str] = ("seq",)) -> DataFrame:
    """Four consecutive reports of a vehicle, all stopped at one position."""
    return accidents(reports, tie, strict=True)


def distinct_reports(reports: DataFrame) -> DataFrame:
    """One row per distinct report (all eight fields, null equal to null).

    ``first_seq`` is the least delivery sequence among its copies.
    """
    return reports.groupBy(*REPORT_FIELDS).agg(F.min("seq").alias("first_seq"))


def accidents_distinct(reports: DataFrame) -> DataFrame:
    """Accidents over distinct reports, so a re-sent report cannot complete four."""
    return accidents(distinct_reports(reports), tie=("first_seq",))


def accident_episodes(
    reports: DataFrame,
    tie: Sequence[Column | str] = ("seq",),
    n: int = STOP_REPORTS,
    chunk_width_s: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """One row per maximal block of ``n`` or more successive zero-speed reports at one position.

    Columns: time1 (first report), time2 (last), vid, xway and seg of the last
    report, dir, pos, n_reports.  A block of m reports matches m - n + 1 rows
    of :func:`accidents`.
    """
    stopped = reports.where(F.col("speed") == 0)
    blocks = equal_value_blocks(
        stopped,
        VEHICLE_KEY,
        _order(tie),
        F.col("pos"),
        time_chunk(F.col("time_s"), chunk_width_s),
        aggs=[("time1", "min", F.col("time_s")), ("time2", "max", F.col("time_s"))],
        last={"xway": F.col("xway"), "seg": F.col("seg")},
    )
    return blocks.where(F.col("value").isNotNull() & (F.col("n_rows") >= n)).select(
        "time1", "time2", "vid", "xway", "seg", "dir",
        F.col("value").alias("pos"), F.col("n_rows").alias("n_reports"),
    )


def accident_segments(reports: DataFrame, tie: Sequence[Column | str] = ("seq",)) -> DataFrame:
    """Episodes per (xway, seg, dir) of their last report: count, vehicles, first and last time."""
    return accident_episodes(reports, tie).groupBy("xway", "seg", "dir").agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.countDistinct("vid").alias("n_vehicles"),
        F.min("time1").alias("first_time"),
        F.max("time2").alias("last_time"),
    )


def accidents_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return accidents(tables.position_reports(spark, folder))


def accidents_strict_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return accidents_strict(tables.position_reports(spark, folder))


def accidents_distinct_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return accidents_distinct(tables.position_reports(spark, folder))


def accident_episodes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return accident_episodes(tables.position_reports(spark, folder))


def accident_segments_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return accident_segments(tables.position_reports(spark, folder))


# The same reports stated in SQL over a ``position_reports`` view, for tests.
ACCIDENTS_SQL = """
WITH s AS (
  SELECT *, lag(pos, 1) OVER w AS p1, lag(pos, 2) OVER w AS p2, lag(pos, 3) OVER w AS p3,
         lag(time_s, 3) OVER w AS t3
  FROM position_reports WHERE speed = 0
  WINDOW w AS (PARTITION BY vid, dir ORDER BY time_s, seq)
)
SELECT t3 AS time1, time_s AS time2, vid, xway, seg, dir, pos
FROM s WHERE pos IS NOT NULL AND p1 = pos AND p2 = pos AND p3 = pos
"""

ACCIDENTS_STRICT_SQL = """
WITH s AS (
  SELECT *, CASE WHEN speed = 0 THEN pos END AS v FROM position_reports
), t AS (
  SELECT *, lag(v, 1) OVER w AS p1, lag(v, 2) OVER w AS p2, lag(v, 3) OVER w AS p3,
         lag(time_s, 3) OVER w AS t3
  FROM s WINDOW w AS (PARTITION BY vid, dir ORDER BY time_s, seq)
)
SELECT t3 AS time1, time_s AS time2, vid, xway, seg, dir, pos
FROM t WHERE v IS NOT NULL AND p1 = v AND p2 = v AND p3 = v
"""

ACCIDENTS_DISTINCT_SQL = """
WITH d AS (
  SELECT time_s, vid, speed, xway, lane, dir, seg, pos, min(seq) AS first_seq
  FROM position_reports GROUP BY ALL
), s AS (
  SELECT *, lag(pos, 1) OVER w AS p1, lag(pos, 2) OVER w AS p2, lag(pos, 3) OVER w AS p3,
         lag(time_s, 3) OVER w AS t3
  FROM d WHERE speed = 0
  WINDOW w AS (PARTITION BY vid, dir ORDER BY time_s, first_seq)
)
SELECT t3 AS time1, time_s AS time2, vid, xway, seg, dir, pos
FROM s WHERE pos IS NOT NULL AND p1 = pos AND p2 = pos AND p3 = pos
"""

ACCIDENT_EPISODES_SQL = """
WITH s AS (
  SELECT *, CASE WHEN pos IS NULL OR lag(pos) OVER w IS NULL OR lag(pos) OVER w <> pos
                 THEN 1 ELSE 0 END AS brk
  FROM position_reports WHERE speed = 0
  WINDOW w AS (PARTITION BY vid, dir ORDER BY time_s, seq)
), b AS (
  SELECT *, sum(brk) OVER (PARTITION BY vid, dir ORDER BY time_s, seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS blk
  FROM s
)
SELECT min(time_s) AS time1, max(time_s) AS time2, vid,
       arg_max(xway, (time_s, seq)) AS xway, arg_max(seg, (time_s, seq)) AS seg, dir,
       max(pos) AS pos, count(*) AS n_reports
FROM b GROUP BY vid, dir, blk
HAVING count(*) >= 4 AND max(pos) IS NOT NULL
"""

ACCIDENT_SEGMENTS_SQL = f"""
SELECT xway, seg, dir, count(*) AS n_episodes, count(DISTINCT vid) AS n_vehicles,
       min(time1) AS first_time, max(time2) AS last_time
FROM ({ACCIDENT_EPISODES_SQL}) GROUP BY xway, seg, dir
"""
