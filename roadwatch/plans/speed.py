"""Speed fines: every report above the speed limit, and summaries of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.schema import REPORT_FIELDS, SPEED_LIMIT_MPH
from roadwatch.sources import tables

SPEED_FINE_COLUMNS = ("time_s", "vid", "xway", "seg", "dir", "speed")


def speed_fines(reports: DataFrame, limit: int = SPEED_LIMIT_MPH, keep: Sequence[str] = ()) -> DataFrame:
    """One row per report faster than ``limit`` (91 is fined at 90, 90 is not).

    A null speed is never fined; repeated reports each give their own row.
    Plan: a pushed-down Parquet filter and a projection, no shuffle.
    """
    return reports.where(F.col("speed") > F.lit(limit)).select(*SPEED_FINE_COLUMNS, *keep)


def speed_fine_counts(reports: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Fines per (xway, dir, seg): count, distinct vehicles, top speed.

    The groups are few (highways x directions x segments), so the partial
    aggregate before the shuffle already collapses almost all rows.
    """
    return (
        speed_fines(reports, limit)
        .groupBy("xway", "dir", "seg")
        .agg(
            F.count(F.lit(1)).alias("n_fines"),
            F.countDistinct("vid").alias("n_vehicles"),
            F.max("speed").alias("max_speed"),
        )
    )


def speed_fines_distinct(reports: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Fines over distinct reports: copies equal in all eight fields are merged.

    ``n_copies`` counts the copies (exact redeliveries and re-sent reports), so
    its sum equals the row count of :func:`speed_fines`.
    """
    return (
        reports.where(F.col("speed") > F.lit(limit))
        .groupBy(*REPORT_FIELDS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
    )


def speed_fines_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return speed_fines(tables.position_reports(spark, folder))


def speed_fine_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return speed_fine_counts(tables.position_reports(spark, folder))


def speed_fines_distinct_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return speed_fines_distinct(tables.position_reports(spark, folder))


# The same reports stated in SQL over a ``position_reports`` view, for tests.
SPEED_FINES_SQL = """
SELECT time_s, vid, xway, seg, dir, speed
FROM position_reports
WHERE speed > 90
"""

SPEED_FINE_COUNTS_SQL = """
SELECT xway, dir, seg, count(*) AS n_fines, count(DISTINCT vid) AS n_vehicles,
       max(speed) AS max_speed
FROM position_reports
WHERE speed > 90
GROUP BY xway, dir, seg
"""

SPEED_FINES_DISTINCT_SQL = """
SELECT time_s, vid, speed, xway, lane, dir, seg, pos, count(*) AS n_copies
FROM position_reports
WHERE speed > 90
GROUP BY time_s, vid, speed, xway, lane, dir, seg, pos
"""
