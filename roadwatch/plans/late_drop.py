"""The average-speed zone as a feed with a running clock sees it: late reports are dropped.

Reports are taken in the order received.  The clock is the greatest report time
received so far, from any vehicle in the zone.  A session of one vehicle, highway
and direction spans its reports and the gap after them, and closes for good once
the clock reaches its end.  A report joins the open session that its own span
touches.  Without one it starts a session, unless the clock has passed the
report's span already: then it is dropped.

Since the clock follows every report, no vehicle can have two open sessions, and
a session's end is set by the reports that are not behind the clock.  That much
follows from windows over the order received.  Only reports from before the
session's first one depend on each other, because each can let in one still
earlier; those few are judged one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.operators.sequences import DEFAULT_CHUNK_SECONDS, greatest_before, time_chunk
from roadwatch.plans.zone import covering_passes, described_sessions, in_zone, session_totals
from roadwatch.runtime import staged
from roadwatch.schema import SESSION_GAP_S, ZONE_KEY
from roadwatch.sources import tables

# Arrivals whose clock is looked up together.
CLOCK_PART_SECONDS = 10

DROPPED_COLUMNS = ("seq", "time_s", "vid", "xway", "dir", "seg", "arrived_at", "clock_s")
_MERGE = {"min": F.min, "max": F.max, "count": F.sum, "bit_or": F.bit_or}


def received_reports(reports: DataFrame, batch: int = 0, chunk_width_s: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """The zone's reports with their place in the order received, each as a session of its own."""
    number = F.lit(batch).cast("long").alias("batch")
    totals = [column.cast("long").alias(name) if kind == "count" else column.alias(name) for name, kind, column in session_totals()]
    return in_zone(reports).select(
        *ZONE_KEY, "time_s", "seg", "arrived_at", "seq",
        F.struct(number, "arrived_at", "seq").alias("received"),
        F.struct(number, time_chunk(F.unix_seconds("arrived_at"), chunk_width_s).alias("part")).alias("chunk"),
        *totals, F.lit(False).alias("carried"),
    )


def with_clock(rows: DataFrame, clock_s: int | None = None) -> DataFrame:
    """Add ``clock_s``: the greatest time received before a row, or ``clock_s`` if that is greater.

    Only the first arrival of each report time can move the clock.  These are
    listed for every few seconds of arrivals, as far as they lie ahead of the
    clock by then, and joined to the reports of the same seconds.
    """
    part = F.floor(F.unix_seconds("arrived_at") / F.lit(CLOCK_PART_SECONDS)).alias("clock_part")
    rows = rows.select("*", part)
    firsts = rows.groupBy("clock_part", F.col("time_s").alias("seen_s")).agg(F.min("received").alias("first"))
    parts = firsts.groupBy("clock_part").agg(
        F.max("seen_s").alias("latest"), F.collect_list(F.struct("seen_s", "first")).alias("seen")
    )
    # One row for every few seconds of the feed, however many reports they hold.
    before = Window.orderBy("clock_part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.greatest(F.max("latest").over(before), F.lit(clock_s).cast("int"))
    ahead = F.filter("seen", lambda one: F.col("start").isNull() | (one["seen_s"] > F.col("start")))
    parts = parts.withColumn("start", start).select("clock_part", "start", ahead.alias("ahead"))
    passed = F.filter("ahead", lambda one: one["first"] < F.col("received"))
    clock = F.greatest("start", F.array_max(F.transform(passed, lambda one: one["seen_s"])))
    return rows.join(parts, "clock_part").withColumn("clock_s", clock).drop("clock_part", "start", "ahead")


def _reaches(time: Column, other: Column, gap_s: int) -> Column:
    """Whether the span of ``time`` goes beyond ``other``."""
    return time.cast("long") + gap_s > other


def judged(rows: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Add ``session`` (the place and first time of the report that opened it) and ``dropped``.

    ``rows`` are those of :func:`with_clock`, with open sessions of earlier
    batches as carried rows without a clock.
    """
    rows = staged(rows, "clocked_reports")
    behind = ~_reaches(F.col("time_s"), F.col("clock_s"), gap_s)
    rows = rows.withColumn("on_time", ~F.coalesce(behind, F.lit(False)))
    rows = greatest_before(rows, ZONE_KEY, ["received"], F.when(F.col("on_time"), F.col("time2")), F.col("chunk"), "reached")
    still_open = F.coalesce(_reaches(F.col("reached"), F.col("clock_s"), gap_s), F.lit(False))
    joins = still_open & ~(F.col("time_s") > F.col("reached").cast("long") + gap_s)
    own = F.when(F.col("on_time") & ~joins, F.struct("received", F.col("time1").alias("first")))
    rows = rows.withColumn("own", own)
    rows = greatest_before(rows, ZONE_KEY, ["received"], F.col("own"), F.col("chunk"), "opened")
    rows = rows.withColumn("session", F.coalesce("own", "opened")).withColumn("dropped", ~F.col("on_time") & ~still_open)
    rows = staged(rows.drop("own", "opened", "reached"), "late_drop")
    early = ~F.col("dropped") & (F.col("time_s") < F.col("session.first"))
    return rows.where(~early).unionByName(_judged_in_turn(rows.where(early), gap_s))


def _judged_in_turn(rows: DataFrame, gap_s: int) -> DataFrame:
    """Drop the reports from before a session's first one that no accepted report leads to.

    Times are cut into cells as long as the gap.  Beyond an empty cell nothing can
    join the session; the rest is read in the order received, with one time
    remembered for each session.
    """
    session = [*ZONE_KEY, "session"]
    rows = rows.withColumn("cell", F.floor(F.col("time_s") / F.lit(gap_s)))
    cells = rows.select(*session, "cell").distinct()
    downwards = Window.partitionBy(*session).orderBy(F.desc("cell"))
    above = F.coalesce(F.lag("cell").over(downwards), F.floor(F.col("session.first") / F.lit(gap_s)))
    cells = cells.withColumn("gap", (above - F.col("cell") > 1).cast("int"))
    apart = F.sum("gap").over(downwards.rowsBetween(Window.unboundedPreceding, 0)) > 0
    rows = rows.join(cells.select(*session, "cell", apart.alias("apart")), [*session, "cell"]).drop("cell")
    near = rows.where("not apart").drop("apart", "dropped")

    def in_turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = first = None
        for batch in batches:
            dropped = []
            for key, start, time_s, on_time in zip(batch["key"], batch["start"], batch["time"], batch["in_time"], strict=True):
                if key != current:
                    current, first = key, start
                joins = on_time or time_s + gap_s >= first
                dropped.append(not joins)
                if joins:
                    first = min(first, time_s)
            yield batch[["row"]].assign(dropped=dropped)

    key = F.to_json(F.struct(*session)).alias("key")
    packed = near.select(
        key, F.col("session.first").alias("start"), F.col("time_s").alias("time"), F.col("on_time").alias("in_time"),
        F.col("received").alias("place"), F.struct(*near.columns).alias("row"),
    )
    dealt = packed.repartition("key").sortWithinPartitions("key", "place").drop("place")
    row_type = packed.schema["row"].dataType.simpleString()
    told = dealt.mapInPandas(in_turn, f"row {row_type}, dropped boolean").select("row.*", "dropped")
    return rows.where("apart").drop("apart").withColumn("dropped", F.lit(True)).unionByName(told)


def sessions_of(rows: DataFrame) -> DataFrame:
    """The sessions that the kept reports make, by the report that opened them."""
    kept = rows.where("not dropped").groupBy(*ZONE_KEY, "session")
    return kept.agg(*(_MERGE[kind](name).alias(name) for name, kind, _ in session_totals()))


def dropped_late_reports(reports: DataFrame) -> DataFrame:
    """Every report that comes too late for its session, with the clock at its arrival."""
    return judged(with_clock(received_reports(reports))).where("dropped").select(*DROPPED_COLUMNS)


def avg_speed_as_received(reports: DataFrame) -> DataFrame:
    """Average speed of covering passes when late reports are dropped."""
    return covering_passes(described_sessions(sessions_of(judged(with_clock(received_reports(reports))))))


def dropped_late_reports_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return dropped_late_reports(tables.position_reports(spark, folder))
