"""The reports as outputs of a stream: batch operators with a carry table.

Each function here returns an output for
:func:`roadwatch.streaming.batches.run_outputs`.  It applies the operators of
the batch reports to a micro-batch together with the few rows carried over from
earlier ones, so a vehicle's reports are cut into chunks and spread over tasks
as they are in batch, and no state is kept outside of tables.

"In the order received" means batch by batch, and within a batch by the columns
of ``order``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.columns import delivery_order, delivery_seq, delivery_time, truncated_mean
from roadwatch.operators.sequences import (
    DEFAULT_CHUNK_SECONDS,
    closed_runs,
    greatest_before,
    joined_sessions,
    merged_fragments,
    repeated_values,
    session_fragments,
    sessions_ended_by,
    time_chunk,
)
from roadwatch.plans import late_drop
from roadwatch.plans.accidents import ACCIDENT_COLUMNS
from roadwatch.plans.runs import RUN_FINE_COLUMNS
from roadwatch.plans.speed import speed_fines
from roadwatch.plans.zone import covering_passes, described_sessions, in_zone, session_totals, time_micros
from roadwatch.schema import (
    ACCIDENT_REPORT,
    AVG_SPEED_LIMIT_MPH,
    AVG_SPEED_REPORT,
    FEED_SCHEMA,
    REPORT_FIELDS,
    RUN_MIN_REPORTS,
    SESSION_GAP_S,
    SPEED_LIMIT_MPH,
    SPEED_REPORT,
    STOP_REPORTS,
    TIME_BASE_EPOCH_S,
    VEHICLE_KEY,
    ZONE_FIRST_SEG,
    ZONE_KEY,
    ZONE_LAST_SEG,
)
from roadwatch.streaming.batches import MicroBatch, Output, Step

# Arrival order of the typed feed and of landed lines.
FEED_ARRIVAL = ("arrived_at", "seq")
LINE_ARRIVAL = ("landed_at", "file_id", "line_no")


def _received(batch: MicroBatch, order: Sequence[str], width_s: int) -> list[Column]:
    """A row's place in the order received, and the chunk of that order it lies in."""
    number = F.lit(batch.number).cast("long")
    return [
        F.struct(number.alias("batch"), *order).alias("received"),
        F.struct(number.alias("batch"), time_chunk(F.unix_seconds(order[0]), width_s).alias("part")).alias("chunk"),
    ]


def _with_carried(rows: DataFrame, carried: DataFrame | None) -> DataFrame:
    return rows if carried is None else carried.select(*rows.columns).unionByName(rows)


def speed_fine_output(limit: int = SPEED_LIMIT_MPH) -> Output:
    """Each report faster than ``limit``."""
    return lambda batch, carried: Step(rows=speed_fines(batch.rows, limit))


def accident_output(
    strict: bool = False,
    order: Sequence[str] = FEED_ARRIVAL,
    n: int = STOP_REPORTS,
    chunk_width_s: int = DEFAULT_CHUNK_SECONDS,
) -> Output:
    """Each time the last ``n`` stopped reports received of a vehicle share a position.

    With ``strict`` a moving report in between breaks the row.  Carried are the
    last ``n - 1`` reports of every vehicle and direction.
    """

    def step(batch: MicroBatch, carried: DataFrame | None) -> Step:
        stopped = F.col("speed") == 0
        rows = batch.rows if strict else batch.rows.where(stopped)
        rows = rows.select(
            *VEHICLE_KEY, "time_s", "xway", "seg", F.when(stopped, F.col("pos")).alias("pos"),
            *_received(batch, order, chunk_width_s),
        )
        rows = _with_carried(rows, carried)
        found = repeated_values(
            rows, VEHICLE_KEY, ["received"], F.col("pos"), n, F.col("chunk"), oldest={"time1": F.col("time_s")}
        )
        latest = Window.partitionBy(*VEHICLE_KEY).orderBy(F.desc("received"))
        last = rows.withColumn("back", F.row_number().over(latest)).where(F.col("back") < n).drop("back")
        return Step(found.withColumn("time2", F.col("time_s")).select(*ACCIDENT_COLUMNS), last)

    return step


def zone_run_fine_output(
    order: Sequence[str] = FEED_ARRIVAL,
    min_reports: int = RUN_MIN_REPORTS,
    min_avg_mph: int = AVG_SPEED_LIMIT_MPH,
    chunk_width_s: int = DEFAULT_CHUNK_SECONDS,
) -> Output:
    """Run-based fines, judged when a vehicle's next report outside the zone arrives.

    Carried is one row for each vehicle inside the zone: the totals of its run so
    far, which count as one report of that weight in the next batch.
    """
    aggs = [
        ("first", "min", F.col("first")),
        ("n_reports", "sum", F.col("n_reports")),
        ("speed_sum", "sum", F.col("speed_sum")),
    ]

    def step(batch: MicroBatch, carried: DataFrame | None) -> Step:
        received, chunk = _received(batch, order, chunk_width_s)
        rows = batch.rows.where(F.col("speed").isNotNull()).select(
            *VEHICLE_KEY, "time_s", "xway", F.col("seg").between(ZONE_FIRST_SEG, ZONE_LAST_SEG).alias("inside"),
            F.lit(1).cast("long").alias("n_reports"), F.col("speed").cast("long").alias("speed_sum"), received, chunk,
        ).withColumn("first", F.struct("received", "time_s", "chunk"))
        if carried is not None:
            so_far = carried.where(~F.col("closed")).select(
                *VEHICLE_KEY, F.col("first.time_s").alias("time_s"), F.lit(None).cast("int").alias("xway"),
                F.lit(True).alias("inside"), "n_reports", "speed_sum", F.col("first.received").alias("received"),
                F.col("first.chunk").alias("chunk"), "first",
            )
            rows = _with_carried(rows, so_far)
        runs = closed_runs(
            rows, VEHICLE_KEY, ["received"], F.col("inside"), F.col("chunk"), aggs,
            closing={"time2": F.col("time_s"), "xway": F.col("xway")}, with_open=True,
        ).withColumn("time1", F.col("first.time_s")).withColumn("avg_speed", truncated_mean(F.col("speed_sum"), F.col("n_reports")))
        fined = F.col("closed") & (F.col("n_reports") >= min_reports) & (F.col("avg_speed") > min_avg_mph)
        return Step(runs.where(fined).select(*RUN_FINE_COLUMNS), runs.where(~F.col("closed")))

    return step


def distinct_report_output(name: str) -> Output:
    """Each distinct report (eight fields) the first time it is seen, with its earliest delivery.

    ``name`` is the output's own: what it wrote for earlier batches tells which
    reports were seen, so copies are dropped however late they come.
    """

    def step(batch: MicroBatch, carried: DataFrame | None) -> Step:
        rows = batch.rows.select(*REPORT_FIELDS, delivery_order(F.col("arrived_at"), F.col("seq")).alias("order"))
        before = batch.written_before(name, FEED_SCHEMA)
        if before is not None:
            rows = rows.unionByName(before.select(*REPORT_FIELDS), allowMissingColumns=True)
        # Those seen before have no order.
        found = rows.groupBy(*REPORT_FIELDS).agg(F.min("order").alias("first"), F.bool_or(F.col("order").isNull()).alias("seen"))
        first = delivery_seq(F.col("first")).alias("seq"), delivery_time(F.col("first")).alias("arrived_at")
        return Step(found.where(~F.col("seen")).select(first[0], *REPORT_FIELDS, first[1]))

    return step


def late_report_output(order: Sequence[str] = FEED_ARRIVAL, chunk_width_s: int = DEFAULT_CHUNK_SECONDS) -> Output:
    """Reports received after a later-timed one of their vehicle and direction.

    Carried is the latest report time of every vehicle and direction.
    """

    def step(batch: MicroBatch, carried: DataFrame | None) -> Step:
        rows = batch.rows.select("seq", *VEHICLE_KEY, "time_s", "arrived_at", *_received(batch, order, chunk_width_s))
        rows = _with_carried(rows, carried)
        led = greatest_before(rows, VEHICLE_KEY, ["received"], F.col("time_s"), F.col("chunk"), "lead_time_s")
        late = led.where(F.col("time_s") < F.col("lead_time_s")).withColumn("lateness_s", F.col("lead_time_s") - F.col("time_s"))
        names = [name for name in rows.columns if name not in VEHICLE_KEY]
        ahead = rows.groupBy(*VEHICLE_KEY).agg(F.max_by(F.struct(*names), "time_s").alias("row")).select(*VEHICLE_KEY, "row.*")
        return Step(late.select("seq", *VEHICLE_KEY, "time_s", "arrived_at", "lead_time_s", "lateness_s"), ahead)

    return step


def zone_session_output(
    allowed_lateness_s: int | None = None,
    only_covering: bool = False,
    min_avg_mph: float | None = None,
    chunk_width_s: int = DEFAULT_CHUNK_SECONDS,
) -> Output:
    """Gap sessions inside the zone, once complete; or just the covering passes with their speed.

    Sessions follow the time of the reports, however late these arrive, and stay
    open until the feed ends.  With ``allowed_lateness_s`` they are written that
    long after they could last grow; a report that comes later starts a session
    of its own.  Carried are the open sessions, cut at every ``chunk_width_s`` of
    report time, so that those of one vehicle lie in many tasks.
    """
    aggs = session_totals()

    def step(batch: MicroBatch, carried: DataFrame | None) -> Step:
        new = session_fragments(in_zone(batch.rows), ZONE_KEY, time_micros(F.col("time_s")), SESSION_GAP_S, aggs, chunk_width_s)
        if not batch.ended and allowed_lateness_s is None:
            return Step(carry=new, adds=True)
        together = merged_fragments(_with_carried(new, carried), ZONE_KEY, SESSION_GAP_S, aggs)
        if batch.ended:
            sessions, still_open = joined_sessions(together, ZONE_KEY, SESSION_GAP_S, aggs), together.where(F.lit(False))
        else:
            waited_us = (TIME_BASE_EPOCH_S + SESSION_GAP_S + allowed_lateness_s) * 1_000_000
            last_us = (batch.latest_us or 0) - waited_us
            sessions, still_open = sessions_ended_by(together, ZONE_KEY, SESSION_GAP_S, aggs, last_us)
        sessions = described_sessions(sessions)
        return Step(covering_passes(sessions, min_avg_mph) if only_covering else sessions, still_open)

    return step


def late_drop_output(dropped: bool = False, chunk_width_s: int = DEFAULT_CHUNK_SECONDS) -> Output:
    """Average speed of covering passes where late reports are dropped; or the dropped reports.

    Sessions are written once the clock of the feed has passed their end.  Carried
    are the open ones, at most one for each vehicle, highway and direction; the
    latest of them also tells the clock.
    """

    def step(batch: MicroBatch, carried: DataFrame | None) -> Step:
        clock_s = None if carried is None else carried.agg(F.max("time2")).first()[0]
        rows = late_drop.with_clock(late_drop.received_reports(batch.rows, batch.number, chunk_width_s), clock_s)
        if carried is not None:
            rows = rows.unionByName(carried, allowMissingColumns=True)
        rows = late_drop.judged(rows)
        latest = batch.rows.transform(in_zone).agg(F.max("time_s")).first()[0]
        clock_s = max((time for time in (clock_s, latest) if time is not None), default=0)
        sessions = late_drop.sessions_of(rows)
        still_open = ~F.lit(batch.ended) & (F.col("time2").cast("long") + SESSION_GAP_S > clock_s)
        carry = sessions.where(still_open).select(
            *ZONE_KEY, F.col("time2").alias("time_s"), F.col("session.received").alias("received"),
            F.struct(F.col("session.received.batch").alias("batch"), time_chunk(F.unix_seconds("session.received.arrived_at"), chunk_width_s).alias("part")).alias("chunk"),
            *(name for name, _, _ in session_totals()), F.lit(True).alias("carried"),
        )
        if dropped:
            return Step(rows.where("dropped").select(*late_drop.DROPPED_COLUMNS), carry)
        return Step(covering_passes(described_sessions(sessions.where(~still_open))), carry)

    return step


# Outputs whose rows count as offences, and the column that counts them.
OFFENCE_COUNTS = {SPEED_REPORT: "n_speed_fines", AVG_SPEED_REPORT: "n_avg_speed_fines", ACCIDENT_REPORT: "n_accidents"}


def offence_count_output() -> Output:
    """Each vehicle's rows in the three reports that outputs before this one write.

    The carry table is the result: one row for each vehicle with an offence so far.
    """

    def step(batch: MicroBatch, carried: DataFrame | None) -> Step:
        rows = carried
        for report, counted in OFFENCE_COUNTS.items():
            counts = [F.lit(int(name == counted)).cast("long").alias(name) for name in OFFENCE_COUNTS.values()]
            found = batch.written(report)
            if found is not None:
                rows = _with_carried(found.select("vid", *counts), rows)
        if rows is None:
            return Step()
        return Step(carry=rows.groupBy("vid").agg(*(F.sum(name).alias(name) for name in OFFENCE_COUNTS.values())))

    return step


def of_valid_lines(output: Output) -> Output:
    """An output that sees only the valid ones of parsed lines."""
    return lambda batch, carried: output(replace(batch, rows=batch.rows.where(F.col("reason").isNull())), carried)
