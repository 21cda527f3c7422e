"""Published reports kept right as report files land late or again.

Of the landings of one file name only the latest so far counts, so every line
counts from the date its file lands until the date that replaces it.  A report
row can only change on a date on which a line of its vehicle starts or stops
counting.  The reports of such a vehicle are therefore made anew for each of its
own dates, and for no others; a row counts plus one on the first date of its
version and minus one on the next.  What remains of the sums is what a date adds
or withdraws.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch import runtime
from roadwatch.operators.sequences import gap_sessions
from roadwatch.plans import jobs
from roadwatch.plans.accidents import accidents
from roadwatch.plans.speed import SPEED_FINE_COLUMNS, speed_fines
from roadwatch.plans.zone import covering_passes, described_sessions, in_zone, session_totals, time_micros
from roadwatch.schema import (
    ACCIDENT_REPORT,
    AVG_SPEED_REPORT,
    FANOUT_SCHEMA,
    REPORT_FIELDS,
    SESSION_GAP_S,
    SPEED_REPORT,
    VEHICLE_KEY,
    ZONE_KEY,
)
from roadwatch.sources import tables
from roadwatch.sources.lines import attach_files, parse_lines, rejected_lines

# A version of a vehicle's lines: the date it starts on and the next one's date.
VERSION = ("since", "next")
CHANGE_COLUMNS = ("landed_on", "change", *FANOUT_SCHEMA.fieldNames(), "n_rows")


def landing_date(landed_at: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(landed_at) / F.lit(86_400)).cast("int"))


def counting_files(files: DataFrame) -> DataFrame:
    """Files that count on some date, from ``since`` until before ``until`` (null: still counting)."""
    landings = Window.partitionBy("file_name").orderBy("landed_at", "file_id")
    dated = files.withColumn("since", landing_date(F.col("landed_at")))
    dated = dated.withColumn("until", F.lead("since").over(landings))
    return dated.where(F.col("until").isNull() | (F.col("until") > F.col("since")))


def _versions(lines: DataFrame, keys: Sequence[str], dates: list[date] | None) -> DataFrame:
    """The lines as they counted from each date on which their key's lines changed."""
    changed = F.explode(F.array("since", "until")).alias("since")
    on = lines.select(*keys, changed).where(F.col("since").isNotNull()).distinct()
    on = on.withColumn("next", F.lead("since").over(Window.partitionBy(*keys).orderBy("since")))
    if dates is not None:
        on = on.where(F.col("since").isin(dates) | F.col("next").isin(dates))
    counts = (F.col("from") <= F.col("since")) & (F.col("until").isNull() | (F.col("since") < F.col("until")))
    return lines.withColumnRenamed("since", "from").join(on, list(keys)).where(counts).drop("from", "until")


def report_changes(lines: DataFrame, dates: Iterable[date] | None = None) -> DataFrame:
    """What each date adds to the three reports or withdraws from them.

    ``lines`` are valid lines with landed_at, file_id, line_no and the dates
    ``since`` and ``until`` of their file.  With ``dates`` only the vehicles that
    change on them are looked at.
    """
    dates = None if dates is None else list(dates)
    fines = speed_fines(lines, keep=("since", "until")).withColumnRenamed("until", "next")
    sessions = gap_sessions(
        _versions(in_zone(lines), ZONE_KEY, dates), [*ZONE_KEY, *VERSION], time_micros(F.col("time_s")), SESSION_GAP_S, session_totals()
    )
    passes = covering_passes(described_sessions(sessions, keep=VERSION), keep=VERSION)
    stopped = _versions(lines.where(F.col("speed") == 0), VEHICLE_KEY, dates)
    stops = accidents(stopped, jobs.ARRIVAL_ORDER, versions=VERSION)
    rows = None
    for report, found in ((SPEED_REPORT, fines), (AVG_SPEED_REPORT, passes), (ACCIDENT_REPORT, stops)):
        tagged = jobs.as_fanout(report, found, keep=VERSION)
        rows = tagged if rows is None else rows.unionByName(tagged)
    starts = F.struct(F.col("since").alias("landed_on"), F.lit(1).alias("n"))
    ends = F.struct(F.col("next").alias("landed_on"), F.lit(-1).alias("n"))
    signed = rows.select(*FANOUT_SCHEMA.fieldNames(), F.inline(F.array(starts, ends))).where(F.col("landed_on").isNotNull())
    if dates is not None:
        signed = signed.where(F.col("landed_on").isin(dates))
    changed = signed.groupBy("landed_on", *FANOUT_SCHEMA.fieldNames()).agg(F.sum("n").alias("n")).where("n <> 0")
    change = F.when(F.col("n") > 0, "added").otherwise("withdrawn")
    return changed.withColumn("change", change).withColumn("n_rows", F.abs("n")).select(*CHANGE_COLUMNS)


def read_changes(spark: SparkSession, output_folder: str) -> DataFrame:
    return spark.read.parquet(f"{output_folder.rstrip('/')}/changes").select(*CHANGE_COLUMNS)


def reports_as_of(changes: DataFrame, day: date | None = None) -> DataFrame:
    """The rows of the three reports at the end of a date, from the changes up to it."""
    until = changes if day is None else changes.where(F.col("landed_on") <= F.lit(day))
    signed = F.when(F.col("change") == "added", F.col("n_rows")).otherwise(-F.col("n_rows"))
    copies = until.groupBy(*FANOUT_SCHEMA.fieldNames()).agg(F.sum(signed).alias("n")).where("n > 0")
    return copies.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).drop("n", "copy")


def update_reports(
    spark: SparkSession, input_folder: str, output_folder: str, dates: Iterable[date] | None = None
) -> DataFrame:
    """Bring the written reports up to date with the landings of some dates (default: all).

    Writes ``changes`` with one partition for each date, which a repeated run
    replaces by the same rows; the three reports, from the changes of all dates;
    and invalid lines with their reasons to ``rejected_lines``.  Dates are meant
    to be run in order.  Returns all changes.
    """
    jobs.check_locations(spark, input_folder, output_folder)
    output_folder = output_folder.rstrip("/")
    lines, files = tables.report_lines(spark, input_folder), tables.report_files(spark, input_folder)
    parsed = runtime.staged(parse_lines(attach_files(lines, files, ["landed_at"])), "dated_lines")
    rejected_lines(parsed, ["line_id", "file_id", "line_no"]).write.mode("overwrite").parquet(f"{output_folder}/{jobs.QUARANTINE_FOLDER}")
    valid = parsed.where(F.col("reason").isNull()).select("file_id", "line_no", "landed_at", *REPORT_FIELDS)
    dated = valid.join(counting_files(files).select("file_id", "since", "until"), "file_id")
    changes = report_changes(dated, dates)
    changes.repartition("landed_on").write.mode("overwrite").partitionBy("landed_on").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(f"{output_folder}/changes")
    changes = read_changes(spark, output_folder)
    current = reports_as_of(changes)
    columns = jobs.REPORT_COLUMNS | {SPEED_REPORT: ("time1", *SPEED_FINE_COLUMNS[1:])}
    jobs.write_reports(
        {report: current.where(F.col("report") == report).select(*names) for report, names in columns.items()}, output_folder
    )
    return changes


def daily_report_changes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return update_reports(spark, folder, runtime.scratch_path(spark, "daily_reports"))
