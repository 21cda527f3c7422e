"""The sequence operators on a generic event table (user events).

The same operators that find covering passes and stopped vehicles work on any
keyed, timed table: here, user sessions that contain every event type, and
events that end four successive events of one type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.columns import ntz_epoch_seconds
from roadwatch.operators.sequences import gap_sessions, repeated_values, time_chunk
from roadwatch.sources import tables

# The five event types a covering session must contain, matched exactly.
EVENT_TYPES = ("click", "view", "purchase", "signup", "error")
EVENT_SESSION_GAP_S = 12 * 3600
EVENT_CHUNK_SECONDS = 24 * 3600


def _micros(ts):
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts.cast("timestamp_ntz"))


def event_covering_sessions(
    events: DataFrame,
    required: Sequence[str] = EVENT_TYPES,
    gap_s: int = EVENT_SESSION_GAP_S,
    chunk_width_s: int = EVENT_CHUNK_SECONDS,
) -> DataFrame:
    """User sessions (gap at most ``gap_s``) that contain every required type.

    Rows with a null user_id or ts are ignored; other or null types count as
    events but cover nothing.  Columns: user_id, time1, time2, n_events.
    """
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    bit = F.lit(None).cast("long")
    for i, name in enumerate(required):
        bit = F.when(F.col("event_type") == F.lit(name), F.lit(1 << i).cast("long")).otherwise(bit)
    s = gap_sessions(
        rows,
        ["user_id"],
        _micros(F.col("ts")),
        gap_s,
        aggs=[
            ("time1", "min", F.col("ts")),
            ("time2", "max", F.col("ts")),
            ("n_events", "count", F.lit(1)),
            ("type_mask", "bit_or", bit),
        ],
        chunk_width_s=chunk_width_s,
    )
    full = (1 << len(required)) - 1
    return s.where(F.col("type_mask") == full).select("user_id", "time1", "time2", "n_events")


def event_repeats(events: DataFrame, n: int = 4, chunk_width_s: int = EVENT_CHUNK_SECONDS) -> DataFrame:
    """Events that end ``n`` successive events of one type for their user.

    Per user, ordered by ts, event_id, event_type, value, props (so only
    identical rows tie).  Columns: user_id, event_id, event_type, time1 (ts of
    the oldest of the n), time2 (own ts).
    """
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    out = repeated_values(
        rows,
        ["user_id"],
        [F.col("ts"), F.col("event_id"), F.col("event_type"), F.col("value"), F.col("props")],
        F.col("event_type"),
        n,
        time_chunk(ntz_epoch_seconds(F.col("ts").cast("timestamp_ntz")), chunk_width_s),
        oldest={"time1": F.col("ts")},
    )
    return out.select("user_id", "event_id", "event_type", "time1", F.col("ts").alias("time2"))


def event_covering_sessions_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return event_covering_sessions(tables.events(spark, folder))


def event_repeats_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return event_repeats(tables.events(spark, folder))


# The same jobs stated in SQL over an ``events`` view, for tests.
EVENT_COVERING_SESSIONS_SQL = """
WITH e AS (
  SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 12 HOUR
                 THEN 1 ELSE 0 END AS brk
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT user_id, min(ts) AS time1, max(ts) AS time2, count(*) AS n_events
FROM s GROUP BY user_id, sid
HAVING count(DISTINCT event_type) FILTER (
         WHERE event_type IN ('click', 'view', 'purchase', 'signup', 'error')) = 5
"""

EVENT_REPEATS_SQL = """
WITH e AS (
  SELECT *, lag(event_type, 1) OVER w AS p1, lag(event_type, 2) OVER w AS p2,
         lag(event_type, 3) OVER w AS p3, lag(ts, 3) OVER w AS t3
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, event_type, value, props)
)
SELECT user_id, event_id, event_type, t3 AS time1, ts AS time2
FROM e WHERE event_type IS NOT NULL AND p1 = event_type AND p2 = event_type AND p3 = event_type
"""
