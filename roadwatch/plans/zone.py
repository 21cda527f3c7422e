"""Average-speed zone: gap sessions inside segments 52 to 56.

A vehicle's reports inside the zone are grouped per (vid, xway, dir) into
sessions that break where two reports are more than 180 s apart.  A session
that saw every zone segment is a *covering pass*; its average speed is the
distance between its extreme positions over its duration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.columns import segment_bit, speed_from_extent
from roadwatch.operators.sequences import DEFAULT_CHUNK_SECONDS, Agg, gap_sessions
from roadwatch.schema import (
    AVG_SPEED_LIMIT_MPH,
    SESSION_GAP_S,
    ZONE_FIRST_SEG,
    ZONE_KEY,
    ZONE_LAST_SEG,
)
from roadwatch.sources import tables

# Segments in one mask; wider zones use several.
MASK_BITS = 64

AVG_SPEED_COLUMNS = ("time1", "time2", "vid", "xway", "dir", "avg_speed")


def time_micros(time_s):
    return time_s.cast("long") * F.lit(1_000_000)


def _segment_mask(first_seg: int, one_of_several: bool):
    """The bit of a report's segment in the mask that starts at ``first_seg``."""
    bit = segment_bit(F.col("seg"), first_seg)
    if not one_of_several:
        return bit
    return F.when(F.col("seg").between(first_seg, first_seg + MASK_BITS - 1), bit).otherwise(F.lit(0).cast("long"))


def zone_sessions(
    reports: DataFrame,
    first_seg: int = ZONE_FIRST_SEG,
    last_seg: int = ZONE_LAST_SEG,
    gap_s: int = SESSION_GAP_S,
    chunk_width_s: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Every gap session of zone reports, with extents and segment coverage.

    Rows with seg in [first_seg, last_seg] and a non-null pos take part.
    Columns: time1, time2, vid, xway, dir, n_reports, n_segments, min_pos,
    max_pos, covered (all zone segments seen).  Speed plays no part.
    """
    aggs = session_totals(first_seg, last_seg)
    zone = in_zone(reports, first_seg, last_seg)
    s = gap_sessions(zone, ZONE_KEY, time_micros(F.col("time_s")), gap_s, aggs, chunk_width_s)
    return described_sessions(s, last_seg - first_seg + 1)


def in_zone(reports: DataFrame, first_seg: int = ZONE_FIRST_SEG, last_seg: int = ZONE_LAST_SEG) -> DataFrame:
    """The reports that take part in zone sessions."""
    return reports.where(F.col("seg").between(first_seg, last_seg) & F.col("pos").isNotNull())


def session_totals(first_seg: int = ZONE_FIRST_SEG, last_seg: int = ZONE_LAST_SEG) -> list[Agg]:
    """What a zone session sums up of its reports."""
    n_segs = last_seg - first_seg + 1
    masks = {f"seg_mask_{k}": _segment_mask(first_seg + k, n_segs > MASK_BITS) for k in range(0, n_segs, MASK_BITS)}
    return [
        ("time1", "min", F.col("time_s")),
        ("time2", "max", F.col("time_s")),
        ("n_reports", "count", F.lit(1)),
        *((name, "bit_or", mask) for name, mask in masks.items()),
        ("min_pos", "min", F.col("pos")),
        ("max_pos", "max", F.col("pos")),
    ]


def described_sessions(
    sessions: DataFrame, n_segs: int = ZONE_LAST_SEG - ZONE_FIRST_SEG + 1, keep: Sequence[str] = ()
) -> DataFrame:
    """Sessions with their number of segments and whether they saw all ``n_segs``."""
    masks = [name for name in sessions.columns if name.startswith("seg_mask_")]
    n_segments = sum((F.bit_count(name) for name in masks), F.lit(0)).cast("int")
    return sessions.select(
        "time1",
        "time2",
        "vid",
        "xway",
        "dir",
        "n_reports",
        n_segments.alias("n_segments"),
        "min_pos",
        "max_pos",
        (n_segments == n_segs).alias("covered"),
        *keep,
    )


def _with_avg_speed(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn(
        "avg_speed",
        speed_from_extent(F.col("min_pos"), F.col("max_pos"), F.col("time1"), F.col("time2")),
    )


def avg_speed(
    reports: DataFrame,
    min_avg_mph: float | None = None,
    first_seg: int = ZONE_FIRST_SEG,
    last_seg: int = ZONE_LAST_SEG,
    gap_s: int = SESSION_GAP_S,
    chunk_width_s: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Average speed of every covering pass of the zone.

    With ``min_avg_mph`` unset every covering pass is kept, whatever its speed;
    set it (60 for fines) to keep only passes strictly faster.  A pass of zero
    duration has a null speed and is never fined.
    """
    return covering_passes(zone_sessions(reports, first_seg, last_seg, gap_s, chunk_width_s), min_avg_mph)


def covering_passes(sessions: DataFrame, min_avg_mph: float | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """The sessions that saw the whole zone, with their average speed."""
    out = _with_avg_speed(sessions.where(F.col("covered")))
    if min_avg_mph is not None:
        out = out.where(F.col("avg_speed") > F.lit(float(min_avg_mph)))
    return out.select(*AVG_SPEED_COLUMNS, *keep)


def avg_speed_fines(reports: DataFrame, min_avg_mph: float = AVG_SPEED_LIMIT_MPH) -> DataFrame:
    """Covering passes whose average speed is above ``min_avg_mph``."""
    return avg_speed(reports, min_avg_mph=min_avg_mph)


def zone_summary(reports: DataFrame, min_avg_mph: float = AVG_SPEED_LIMIT_MPH) -> DataFrame:
    """Per (xway, dir): sessions, covering passes, fined passes, vehicles fined or not.

    ``n_vehicles`` counts distinct vehicles among covering passes.
    """
    s = _with_avg_speed(zone_sessions(reports))
    fined = F.col("covered") & F.coalesce(F.col("avg_speed") > F.lit(float(min_avg_mph)), F.lit(False))
    return s.groupBy("xway", "dir").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count(F.when(F.col("covered"), 1)).alias("n_covering"),
        F.count(F.when(fined, 1)).alias("n_fined"),
        F.countDistinct(F.when(F.col("covered"), F.col("vid"))).alias("n_vehicles"),
    )


def vehicle_trips(
    reports: DataFrame, gap_s: int = SESSION_GAP_S, chunk_width_s: int = DEFAULT_CHUNK_SECONDS
) -> DataFrame:
    """Trips: gap sessions of all of a vehicle's reports per highway and direction.

    Rows need a non-null pos.  Columns: time1, time2, vid, xway, dir,
    n_reports, min_pos, max_pos, max_speed, avg_speed.
    """
    rows = reports.where(F.col("pos").isNotNull())
    s = gap_sessions(
        rows,
        ZONE_KEY,
        time_micros(F.col("time_s")),
        gap_s,
        aggs=[
            ("time1", "min", F.col("time_s")),
            ("time2", "max", F.col("time_s")),
            ("n_reports", "count", F.lit(1)),
            ("min_pos", "min", F.col("pos")),
            ("max_pos", "max", F.col("pos")),
            ("max_speed", "max", F.col("speed")),
        ],
        chunk_width_s=chunk_width_s,
    )
    return _with_avg_speed(s).select(
        "time1", "time2", "vid", "xway", "dir", "n_reports", "min_pos", "max_pos",
        "max_speed", "avg_speed",
    )


def zone_sessions_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return zone_sessions(tables.position_reports(spark, folder))


def avg_speed_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return avg_speed(tables.position_reports(spark, folder))


def avg_speed_fines_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return avg_speed_fines(tables.position_reports(spark, folder))


def zone_summary_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return zone_summary(tables.position_reports(spark, folder))


def vehicle_trips_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return vehicle_trips(tables.position_reports(spark, folder))


# The same reports stated in SQL over a ``position_reports`` view, for tests:
# sessions are numbered with lag and a running count of gaps over 180 s.
ZONE_SESSIONS_SQL = """
WITH z AS (
  SELECT * FROM position_reports
  WHERE seg BETWEEN 52 AND 56 AND pos IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(time_s) OVER w IS NULL
                   OR CAST(time_s AS BIGINT) - lag(time_s) OVER w > 180
                 THEN 1 ELSE 0 END AS brk
  FROM z WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time_s)
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY vid, xway, dir ORDER BY time_s
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT min(time_s) AS time1, max(time_s) AS time2, vid, xway, dir,
       count(*) AS n_reports, CAST(count(DISTINCT seg) AS INTEGER) AS n_segments,
       min(pos) AS min_pos, max(pos) AS max_pos, count(DISTINCT seg) = 5 AS covered
FROM s GROUP BY vid, xway, dir, sid
"""

AVG_SPEED_SQL = f"""
SELECT time1, time2, vid, xway, dir,
       CASE WHEN time2 <> time1
            THEN (CAST(max_pos - min_pos AS DOUBLE) / CAST(CAST(time2 AS BIGINT) - time1 AS DOUBLE)) * 2.23694
       END AS avg_speed
FROM ({ZONE_SESSIONS_SQL}) WHERE covered
"""

AVG_SPEED_FINES_SQL = f"SELECT * FROM ({AVG_SPEED_SQL}) WHERE avg_speed > 60"

ZONE_SUMMARY_SQL = f"""
WITH s AS (
  SELECT *, CASE WHEN time2 <> time1
                 THEN (CAST(max_pos - min_pos AS DOUBLE) / CAST(CAST(time2 AS BIGINT) - time1 AS DOUBLE)) * 2.23694
            END AS avg_speed
  FROM ({ZONE_SESSIONS_SQL})
)
SELECT xway, dir, count(*) AS n_sessions,
       count(*) FILTER (WHERE covered) AS n_covering,
       count(*) FILTER (WHERE covered AND avg_speed > 60) AS n_fined,
       count(DISTINCT vid) FILTER (WHERE covered) AS n_vehicles
FROM s GROUP BY xway, dir
"""

VEHICLE_TRIPS_SQL = """
WITH z AS (
  SELECT * FROM position_reports WHERE pos IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(time_s) OVER w IS NULL
                   OR CAST(time_s AS BIGINT) - lag(time_s) OVER w > 180
                 THEN 1 ELSE 0 END AS brk
  FROM z WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time_s)
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY vid, xway, dir ORDER BY time_s
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
), t AS (
  SELECT min(time_s) AS time1, max(time_s) AS time2, vid, xway, dir,
         count(*) AS n_reports, min(pos) AS min_pos, max(pos) AS max_pos,
         max(speed) AS max_speed
  FROM s GROUP BY vid, xway, dir, sid
)
SELECT *, CASE WHEN time2 <> time1
               THEN (CAST(max_pos - min_pos AS DOUBLE) / CAST(CAST(time2 AS BIGINT) - time1 AS DOUBLE)) * 2.23694
          END AS avg_speed
FROM t
"""
