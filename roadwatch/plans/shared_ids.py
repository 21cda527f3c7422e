"""When a vehicle id is on several trips at once.

Fines and accidents of such a time may mix several vehicles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.plans.zone import VEHICLE_TRIPS_SQL, vehicle_trips
from roadwatch.sources import tables


def shared_vehicle_ids(reports: DataFrame) -> DataFrame:
    """Longest stretches of seconds in which an id has two or more trips under way.

    Columns: vid, from_s, to_s (both included) and max_trips.  Trips of one id are
    at least a session gap apart on each highway and direction, so the time
    span bounds the rows that one id has here.
    """
    trips = vehicle_trips(reports).select("vid", F.col("time1").cast("long").alias("start"), F.col("time2").cast("long").alias("last"))
    ended = F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("step"))
    begins = F.struct(F.col("start").alias("at"), F.lit(1).alias("step"))
    steps = trips.select("vid", F.inline(F.array(begins, ended)))
    by_time = Window.partitionBy("vid").orderBy("at")
    under_way = (
        steps.groupBy("vid", "at")
        .agg(F.sum("step").alias("step"))
        .withColumn("trips", F.sum("step").over(by_time))
        .withColumn("until", F.lead("at").over(by_time) - 1)
        .withColumn("starts", (F.col("trips") >= 2) & (F.col("trips") - F.col("step") < 2))
        .withColumn("stretch", F.count_if("starts").over(by_time))
    )
    found = under_way.where("trips >= 2").groupBy("vid", "stretch")
    return found.agg(
        F.min("at").cast("int").alias("from_s"), F.max("until").cast("int").alias("to_s"), F.max("trips").alias("max_trips")
    ).drop("stretch")


def shared_vehicle_ids_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return shared_vehicle_ids(tables.position_reports(spark, folder))


# The same over a ``position_reports`` view, for tests: every second of every trip is counted.
SHARED_VEHICLE_IDS_SQL = f"""
WITH seconds AS (
  SELECT vid, unnest(range(CAST(time1 AS BIGINT), CAST(time2 AS BIGINT) + 1)) AS s FROM ({VEHICLE_TRIPS_SQL})
), shared AS (
  SELECT vid, s, count(*) AS trips FROM seconds GROUP BY vid, s HAVING count(*) >= 2
), numbered AS (
  SELECT *, s - row_number() OVER (PARTITION BY vid ORDER BY s) AS stretch FROM shared
)
SELECT vid, CAST(min(s) AS INTEGER) AS from_s, CAST(max(s) AS INTEGER) AS to_s, max(trips) AS max_trips
FROM numbered GROUP BY vid, stretch
"""
