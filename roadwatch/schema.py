"""Field names, types and fixed parameters of a vehicle position report."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields of a report, in the order they appear in a delimited line.
REPORT_FIELDS = ("time_s", "vid", "speed", "xway", "lane", "dir", "seg", "pos")

# Spark type of each report field; pos is 64-bit, the rest 32-bit.
REPORT_TYPES = {
    "time_s": T.IntegerType(),
    "vid": T.IntegerType(),
    "speed": T.IntegerType(),
    "xway": T.IntegerType(),
    "lane": T.IntegerType(),
    "dir": T.IntegerType(),
    "seg": T.IntegerType(),
    "pos": T.LongType(),
}

REPORT_SCHEMA = T.StructType(
    [T.StructField(name, REPORT_TYPES[name], True) for name in REPORT_FIELDS]
)

# Columns of the typed feed table: delivery sequence, the eight fields, arrival.
FEED_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType(), True)]
    + list(REPORT_SCHEMA.fields)
    + [T.StructField("arrived_at", T.TimestampType(), True)]
)

# Report times count seconds from this instant (2026-11-02 00:00:00 UTC).
TIME_BASE_EPOCH_S = 1793577600

# Enforcement parameters of the three reports.
SPEED_LIMIT_MPH = 90
ZONE_FIRST_SEG = 52
ZONE_LAST_SEG = 56
SESSION_GAP_S = 180
AVG_SPEED_LIMIT_MPH = 60
STOP_REPORTS = 4
RUN_MIN_REPORTS = 5

# Metres per second to miles per hour, the factor the average-speed report uses.
MPS_TO_MPH = 2.23694

# Keys: a vehicle's time series is per vehicle and direction; the average-speed
# zone is tracked per vehicle, highway and direction.
VEHICLE_KEY = ("vid", "dir")
ZONE_KEY = ("vid", "xway", "dir")

# Names of the three written reports.
SPEED_REPORT = "speedfines"
AVG_SPEED_REPORT = "avgspeedfines"
ACCIDENT_REPORT = "accidents"

# Column layout shared by the combined (fan-out) result of the three reports.
FANOUT_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType(), False),
        T.StructField("time1", T.IntegerType(), True),
        T.StructField("time2", T.IntegerType(), True),
        T.StructField("vid", T.IntegerType(), True),
        T.StructField("xway", T.IntegerType(), True),
        T.StructField("seg", T.IntegerType(), True),
        T.StructField("dir", T.IntegerType(), True),
        T.StructField("speed", T.IntegerType(), True),
        T.StructField("avg_speed", T.DoubleType(), True),
        T.StructField("pos", T.LongType(), True),
    ]
)
