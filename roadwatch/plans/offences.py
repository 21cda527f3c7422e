"""Per-vehicle offence counts across the three enforcement reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.plans.accidents import ACCIDENTS_SQL, accidents
from roadwatch.plans.speed import SPEED_FINES_SQL, speed_fines
from roadwatch.plans.zone import AVG_SPEED_FINES_SQL, avg_speed_fines
from roadwatch.sources import tables


def vehicle_offences(reports: DataFrame) -> DataFrame:
    """One row per vehicle with a speed fine, average-speed fine or accident.

    Columns: vid, n_speed_fines, n_avg_speed_fines, n_accidents.  The three
    reports are tagged and unioned, then counted in one aggregation, so the
    counting needs a single shuffle with map-side partial counts.
    """
    tagged = (
        speed_fines(reports).select("vid", F.lit(0).alias("_kind"))
        .unionByName(avg_speed_fines(reports).select("vid", F.lit(1).alias("_kind")))
        .unionByName(accidents(reports).select("vid", F.lit(2).alias("_kind")))
    )
    return tagged.groupBy("vid").agg(
        F.count(F.when(F.col("_kind") == 0, 1)).alias("n_speed_fines"),
        F.count(F.when(F.col("_kind") == 1, 1)).alias("n_avg_speed_fines"),
        F.count(F.when(F.col("_kind") == 2, 1)).alias("n_accidents"),
    )


def vehicle_offences_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return vehicle_offences(tables.position_reports(spark, folder))


VEHICLE_OFFENCES_SQL = f"""
WITH t AS (
  SELECT vid, 0 AS kind FROM ({SPEED_FINES_SQL})
  UNION ALL SELECT vid, 1 FROM ({AVG_SPEED_FINES_SQL})
  UNION ALL SELECT vid, 2 FROM ({ACCIDENTS_SQL})
)
SELECT vid, count(*) FILTER (WHERE kind = 0) AS n_speed_fines,
       count(*) FILTER (WHERE kind = 1) AS n_avg_speed_fines,
       count(*) FILTER (WHERE kind = 2) AS n_accidents
FROM t GROUP BY vid
"""
