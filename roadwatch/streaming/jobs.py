"""Stream jobs over the typed report feed and over landed lines.

Speed fines are a plain filter and the de-duplicated feed is a streaming
aggregate in Spark's own state store.  All other jobs run as outputs of a shared
micro-batch (:mod:`roadwatch.streaming.batches`): the source is read once, each
output appends to its own folder and keeps its own checkpoint, and a restart
neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch import runtime
from roadwatch.functions.columns import delivery_order, delivery_seq, delivery_time
from roadwatch.plans.jobs import as_fanout
from roadwatch.plans.landing import LANDED_COLUMNS, QUARANTINE_COLUMNS
from roadwatch.plans.speed import SPEED_FINE_COLUMNS
from roadwatch.schema import (
    ACCIDENT_REPORT,
    AVG_SPEED_LIMIT_MPH,
    AVG_SPEED_REPORT,
    REPORT_FIELDS,
    SPEED_LIMIT_MPH,
    SPEED_REPORT,
)
from roadwatch.sources.lines import parse_lines, require_valid
from roadwatch.streaming import outputs
from roadwatch.streaming.batches import Output, Step, batch_folder, current_rows, run_outputs
from roadwatch.streaming.feed import is_line_marker, is_report_marker

# --------------------------------------------------------------------------
# Stream builders over the typed feed
# --------------------------------------------------------------------------


def speed_fines_stream(feed: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Each report faster than ``limit``, as soon as it is read."""
    return feed.where(F.col("speed") > F.lit(limit)).select(*SPEED_FINE_COLUMNS)


def dedup_stream(feed: DataFrame) -> DataFrame:
    """Each distinct report (eight fields) the first time it is seen; run with :func:`run_updates`.

    A streaming aggregate per distinct report keeps, in Spark's state store,
    the timestamp of the micro-batch that first saw it and its earliest
    delivery (least arrived_at, then seq).  In update mode a batch returns
    every report it touched; only those seen in no other batch pass, so later
    copies are dropped however late they come, and also if the clock steps back.
    The store holds every distinct report in the executors' memory; for long
    feeds take :func:`roadwatch.streaming.outputs.distinct_report_output`.
    """
    seen = [F.min("_batch").alias("_first_batch"), F.max("_batch").alias("_last_batch")]
    first = F.min(delivery_order(F.col("arrived_at"), F.col("seq"))).alias("_first")
    return (
        feed.where(~is_report_marker())
        .withColumn("_batch", F.current_timestamp())
        .groupBy(*REPORT_FIELDS)
        .agg(*seen, first)
        .where((F.col("_first_batch") == F.current_timestamp()) & (F.col("_last_batch") == F.current_timestamp()))
        .select(
            delivery_seq(F.col("_first")).alias("seq"),
            *REPORT_FIELDS,
            delivery_time(F.col("_first")).alias("arrived_at"),
        )
    )


# --------------------------------------------------------------------------
# Runners
# --------------------------------------------------------------------------


def run_to_files(
    stream: DataFrame, output: str, checkpoint: str, fmt: str = "parquet", query_name: str | None = None
):
    """Run a stream over everything available now into a file sink; return the query.

    ``fmt`` is parquet or csv (headerless, like the batch reports); the file
    sink appends.  Restarting with the same checkpoint resumes after the last
    committed micro-batch, and the sink's commit log keeps each batch once,
    so no row is lost or written twice.
    """
    writer = (
        stream.writeStream.format(fmt)
        .option("header", "false")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    return query


def run_to_parquet(stream: DataFrame, output: str, checkpoint: str, query_name: str | None = None):
    """:func:`run_to_files` with a Parquet sink."""
    return run_to_files(stream, output, checkpoint, "parquet", query_name)


def run_updates(stream: DataFrame, output: str, checkpoint: str):
    """Run an update-mode stream whose emitted rows are final into per-batch Parquet folders.

    Each micro-batch is written once through :func:`write_batch_once`; read
    the output back with :func:`read_batches`.
    """
    query = (
        stream.writeStream.foreachBatch(
            lambda batch, batch_id: write_batch_once(batch.sparkSession, batch, output, batch_id)
        )
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


# --------------------------------------------------------------------------
# Outputs that share a micro-batch
# --------------------------------------------------------------------------


def write_batch_once(spark: SparkSession, rows: DataFrame, output: str, batch_id: int) -> None:
    """Write one micro-batch into an output, keeping the output's own progress.

    Each output records the batches it has committed under ``_committed``
    (hidden from readers of the output).  A batch that Spark replays after a
    failure is skipped by outputs that already hold it, and rewritten in
    place by the others, so every output holds every batch exactly once.
    """
    marker = f"{output.rstrip('/')}/_committed/batch_id={int(batch_id)}"
    if runtime.path_exists(spark, marker):
        return
    rows.write.mode("overwrite").parquet(batch_folder(output, batch_id))
    runtime.touch(spark, marker)


def run_feed_outputs(
    feed: DataFrame, feed_outputs: dict[str, Output], output_folder: str, checkpoint: str
) -> StreamingQuery:
    """Run outputs over the typed feed; each appends to ``<output_folder>/<name>``."""
    return run_outputs(feed, feed_outputs, output_folder, checkpoint, "arrived_at", is_report_marker())


def report_outputs(order=outputs.FEED_ARRIVAL, allowed_lateness_s: int | None = None) -> dict[str, Output]:
    """The three reports; accidents follow the order in which reports are received."""
    return {
        SPEED_REPORT: outputs.speed_fine_output(),
        AVG_SPEED_REPORT: outputs.zone_session_output(allowed_lateness_s, only_covering=True),
        ACCIDENT_REPORT: outputs.accident_output(order=order),
    }


def report_fanout_stream(
    feed: DataFrame, output_folder: str, checkpoint: str, allowed_lateness_s: int | None = None
) -> StreamingQuery:
    """One read of the typed feed feeds speedfines, avgspeedfines and accidents."""
    return run_feed_outputs(feed, report_outputs(allowed_lateness_s=allowed_lateness_s), output_folder, checkpoint)


OFFENCES = "vehicle_offences"


def vehicle_offences_stream(
    feed: DataFrame, output_folder: str, checkpoint: str, allowed_lateness_s: int | None = None
) -> StreamingQuery:
    """Keep each vehicle's counts of speed fines, average-speed fines and accidents up to date.

    :func:`vehicle_offence_counts` reads them at any time.
    """
    fines = outputs.zone_session_output(allowed_lateness_s, only_covering=True, min_avg_mph=AVG_SPEED_LIMIT_MPH)
    counted = report_outputs() | {AVG_SPEED_REPORT: fines, OFFENCES: outputs.offence_count_output()}
    return run_feed_outputs(feed, counted, output_folder, checkpoint)


def vehicle_offence_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The counts as of the last finished micro-batch: vid and three counts."""
    counts = current_rows(spark, checkpoint, OFFENCES)
    names = list(outputs.OFFENCE_COUNTS.values())
    if counts is None:
        return spark.createDataFrame([], f"vid INT, {', '.join(f'{name} BIGINT' for name in names)}")
    return counts.select("vid", *names)


def read_report_outputs(spark: SparkSession, output_folder: str) -> DataFrame:
    """Every row the report outputs hold, in the combined layout."""
    schemas = {
        SPEED_REPORT: "time_s INT, vid INT, xway INT, seg INT, dir INT, speed INT",
        AVG_SPEED_REPORT: "time1 INT, time2 INT, vid INT, xway INT, dir INT, avg_speed DOUBLE",
        ACCIDENT_REPORT: "time1 INT, time2 INT, vid INT, xway INT, seg INT, dir INT, pos BIGINT",
    }
    result = None
    for report, schema in schemas.items():
        folder = f"{output_folder.rstrip('/')}/{report}"
        if runtime.path_exists(spark, folder):
            part = as_fanout(report, spark.read.schema(schema).parquet(folder))
            result = part if result is None else result.unionByName(part)
    return result


REJECTED_LINES = "rejected_lines"
LANDED_REPORTS = "reports"


def rejected_line_output() -> Output:
    """The invalid lines with the reason."""
    return lambda batch, carried: Step(rows=batch.rows.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS))


def _run_line_outputs(lines: DataFrame, line_outputs, output_folder: str, checkpoint: str, check=None) -> StreamingQuery:
    """Parse landed lines once and run outputs over them."""
    return run_outputs(parse_lines(lines), line_outputs, output_folder, checkpoint, "landed_at", is_line_marker(), check)


def ingest_lines_stream(lines: DataFrame, output_folder: str, checkpoint: str) -> StreamingQuery:
    """Land files as they arrive: valid lines under ``reports``, bad ones under ``rejected_lines``."""
    landed = outputs.of_valid_lines(lambda batch, carried: Step(rows=batch.rows.select(*LANDED_COLUMNS)))
    return _run_line_outputs(
        lines, {LANDED_REPORTS: landed, REJECTED_LINES: rejected_line_output()}, output_folder, checkpoint
    )


def traffic_reports_stream(
    lines: DataFrame,
    output_folder: str,
    checkpoint: str,
    on_error: str = "fail",
    allowed_lateness_s: int | None = None,
) -> StreamingQuery:
    """The main job as a stream over landed lines.

    With 'fail' the stream stops with :class:`InvalidReportLine` at the first
    micro-batch that holds an invalid line, before writing any of it; with
    'quarantine' invalid lines go to ``<output_folder>/rejected_lines``.
    Accidents follow arrival order (landing time, file, line number).
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")
    reports = {
        name: outputs.of_valid_lines(output)
        for name, output in report_outputs(outputs.LINE_ARRIVAL, allowed_lateness_s).items()
    }
    if on_error == "quarantine":
        reports[REJECTED_LINES] = rejected_line_output()
    return _run_line_outputs(lines, reports, output_folder, checkpoint, require_valid if on_error == "fail" else None)
