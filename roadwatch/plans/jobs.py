"""The report jobs: from landed text or typed reports to written CSV reports.

The main job reads raw report lines once, validates them, and writes three
headerless CSV reports under an output folder:

* ``speedfines.csv``    - time_s, vid, xway, seg, dir, speed
* ``avgspeedfines.csv`` - time1, time2, vid, xway, dir, avg_speed
* ``accidents.csv``     - time1, time2, vid, xway, seg, dir, pos

Each report is a Spark output folder of that name, written as one part file
by default (``single_file``), and replaced on every run.  On a bad line the
job either fails before writing anything (``on_error='fail'``) or sets the
line aside with its reason (``on_error='quarantine'``).

One parse feeds all reports: the parsed lines are staged once as Parquet in
the shared checkpoint folder, which also cuts the lineage, so a lost executor
re-reads the staged table instead of re-parsing text.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch import runtime
from roadwatch.operators.sequences import DEFAULT_CHUNK_SECONDS
from roadwatch.plans.accidents import ACCIDENT_COLUMNS, accidents
from roadwatch.plans.speed import SPEED_FINE_COLUMNS, speed_fines
from roadwatch.plans.zone import AVG_SPEED_COLUMNS, avg_speed
from roadwatch.schema import (
    ACCIDENT_REPORT,
    AVG_SPEED_REPORT,
    FANOUT_SCHEMA,
    REPORT_FIELDS,
    SPEED_LIMIT_MPH,
    SPEED_REPORT,
    ZONE_FIRST_SEG,
    ZONE_LAST_SEG,
)
from roadwatch.sources import tables
from roadwatch.sources.lines import (
    attach_files,
    parse_lines,
    rejected_lines,
    require_valid,
)
from roadwatch.sources.tables import table_path

ON_ERROR_MODES = ("fail", "quarantine")
QUARANTINE_FOLDER = "rejected_lines"

_REPORT_SCHEMAS = {
    SPEED_REPORT: "time_s INT, vid INT, xway INT, seg INT, dir INT, speed INT",
    AVG_SPEED_REPORT: "time1 INT, time2 INT, vid INT, xway INT, dir INT, avg_speed DOUBLE",
    ACCIDENT_REPORT: "time1 INT, time2 INT, vid INT, xway INT, seg INT, dir INT, pos BIGINT",
}
REPORT_COLUMNS = {
    SPEED_REPORT: SPEED_FINE_COLUMNS,
    AVG_SPEED_REPORT: AVG_SPEED_COLUMNS,
    ACCIDENT_REPORT: ACCIDENT_COLUMNS,
}

# Arrival order of a landed line: file landing time, file id, line number.
ARRIVAL_ORDER = ("landed_at", "file_id", "line_no")


def report_folder(output: str, report: str) -> str:
    return f"{output.rstrip('/')}/{report}.csv"


def check_locations(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    """Fail before reading anything if a location is blank or the input is missing."""
    if input_folder is None or not str(input_folder).strip():
        raise ValueError("input location is blank")
    if output_folder is None or not str(output_folder).strip():
        raise ValueError("output folder is blank")
    for name in ("report_lines", "report_files"):
        path = table_path(input_folder, name)
        if not runtime.path_exists(spark, path):
            raise FileNotFoundError(f"input table not found: {path}")


def stage_parsed_lines(spark: SparkSession, input_folder: str, path: str) -> DataFrame:
    """Parse every landed line once and stage the result as Parquet at ``path``.

    Columns: line_id, file_id, line_no, landed_at, the eight fields, reason
    and (for invalid lines only) the raw line.
    """
    lines = tables.report_lines(spark, input_folder)
    files = tables.report_files(spark, input_folder)
    parsed = parse_lines(attach_files(lines, files, ["landed_at"]))
    staged = parsed.select(
        "line_id", "file_id", "line_no", "landed_at", *REPORT_FIELDS, "reason",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
    )
    staged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def validated_reports(
    staged: DataFrame, output_folder: str, on_error: str
) -> DataFrame:
    """The valid lines as typed reports, after applying the error policy.

    'fail' raises on the first invalid line (by line_id) before anything is
    written; 'quarantine' writes invalid lines and reasons under the output
    folder and goes on with the valid ones.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, not {on_error!r}")
    if on_error == "fail":
        require_valid(staged)
    else:
        rejected_lines(staged, ["line_id", "file_id", "line_no"]).write.mode("overwrite").parquet(
            f"{output_folder.rstrip('/')}/{QUARANTINE_FOLDER}"
        )
    # The lines are parsed by now, so a plain filter lets the reports' own
    # filters and columns reach the staged table.
    return staged.where(F.col("reason").isNull()).select("line_id", "file_id", "line_no", "landed_at", *REPORT_FIELDS)


def write_report(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write one report as a headerless CSV folder, replacing it.

    ``single_file`` gathers the report into one part file with a final
    ``repartition(1)`` of the result only, so the work before it keeps its
    parallelism.  Its rows are sorted, so that a rerun writes the same file.
    """
    out = df.repartition(1).sortWithinPartitions(*df.columns) if single_file else df
    out.write.mode("overwrite").option("header", "false").csv(path)


def write_reports(reports: dict[str, DataFrame], output_folder: str, single_file: bool = True) -> None:
    """Write several reports as concurrent Spark jobs.

    The reports share their input but not their work, so their jobs are
    submitted from separate threads and Spark runs them side by side; an error
    in any of them is raised here.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(reports))) as pool:
        futures = [
            pool.submit(write_report, df, report_folder(output_folder, name), single_file)
            for name, df in reports.items()
        ]
        for future in futures:
            future.result()


def read_report(spark: SparkSession, output_folder: str, report: str) -> DataFrame:
    """A written report read back with its column types."""
    return spark.read.schema(_REPORT_SCHEMAS[report]).csv(report_folder(output_folder, report))


def as_fanout(report: str, df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """A report's rows in the shared layout of the combined result, with columns to ``keep``."""
    cols = set(df.columns)
    if report == SPEED_REPORT:
        mapping = {"time1": F.col("time_s")}
    else:
        mapping = {}
    out = []
    for field in FANOUT_SCHEMA.fields:
        if field.name == "report":
            out.append(F.lit(report).alias("report"))
        elif field.name in mapping:
            out.append(mapping[field.name].cast(field.dataType).alias(field.name))
        elif field.name in cols:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*out, *keep)


def read_fanout(spark: SparkSession, output_folder: str, reports: Iterable[str]) -> DataFrame:
    """Every written row of the given reports, in the combined layout."""
    result = None
    for report in reports:
        part = as_fanout(report, read_report(spark, output_folder, report))
        result = part if result is None else result.unionByName(part)
    return result


def build_reports(
    reports: DataFrame,
    tie: Iterable[Column | str],
    which: Iterable[str],
    min_avg_mph: float | None = None,
    limit: int = SPEED_LIMIT_MPH,
    chunk_width_s: int = DEFAULT_CHUNK_SECONDS,
) -> dict[str, DataFrame]:
    """The requested reports over typed reports, ties in time broken by ``tie``."""
    tie = tuple(tie)
    builders = {
        SPEED_REPORT: lambda: speed_fines(reports, limit),
        AVG_SPEED_REPORT: lambda: avg_speed(reports, min_avg_mph=min_avg_mph, chunk_width_s=chunk_width_s),
        ACCIDENT_REPORT: lambda: accidents(reports, tie=tie, chunk_width_s=chunk_width_s),
    }
    return {name: builders[name]().select(*REPORT_COLUMNS[name]) for name in which}


def run_line_reports(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    which: Iterable[str],
    on_error: str = "fail",
    min_avg_mph: float | None = None,
    limit: int = SPEED_LIMIT_MPH,
    single_file: bool = True,
    chunk_width_s: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Validate landed lines and write the requested reports; return what was written."""
    which = list(which)
    check_locations(spark, input_folder, output_folder)
    staging = runtime.scratch_path(spark, "parsed_lines")
    try:
        staged = stage_parsed_lines(spark, input_folder, staging)
        valid = validated_reports(staged, output_folder, on_error)
        write_reports(build_reports(valid, ARRIVAL_ORDER, which, min_avg_mph, limit, chunk_width_s), output_folder, single_file)
    finally:
        runtime.remove_own_folder(spark, staging)
    return read_fanout(spark, output_folder, which)


# Columns that order the lines of text files: by file name, then place in the file.
TEXT_ORDER = ("file_name", "block_start", "line_id")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Delimited report text files as lines, with their place.

    Only a line feed ends a line.  Spark may read a large file in several blocks:
    ``block_start`` is the byte at which a line's block starts, and ``line_id``
    rises within a block, so the order does not depend on the blocks.  It is
    fixed once the lines are staged.
    """
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
    )


def traffic_reports_from_text(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    on_error: str = "fail",
    min_avg_mph: float | None = None,
    single_file: bool = True,
    chunk_width_s: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """The main job over delimited text files (a file, a folder or a glob).

    Lines are parsed once and staged with their file order, which then breaks
    ties in report time: file name, then place.  Invalid lines fail the job or go to
    ``<output_folder>/rejected_lines`` (with line_id, file_name, line, reason).
    """
    if input_path is None or not str(input_path).strip():
        raise ValueError("input location is blank")
    if output_folder is None or not str(output_folder).strip():
        raise ValueError("output folder is blank")
    if not any(ch in input_path for ch in "*?[") and not runtime.path_exists(spark, input_path):
        raise FileNotFoundError(f"input not found: {input_path}")
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, not {on_error!r}")
    parsed = parse_lines(read_text_lines(spark, input_path))
    staged_path = runtime.scratch_path(spark, "parsed_text")
    which = [SPEED_REPORT, AVG_SPEED_REPORT, ACCIDENT_REPORT]
    try:
        parsed.select(
            *TEXT_ORDER, *REPORT_FIELDS, "reason",
            F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        ).write.mode("overwrite").parquet(staged_path)
        staged = spark.read.parquet(staged_path)
        if on_error == "fail":
            require_valid(staged)
        else:
            rejected_lines(staged, ["line_id", "file_name"]).write.mode("overwrite").parquet(
                f"{output_folder.rstrip('/')}/{QUARANTINE_FOLDER}"
            )
        valid = staged.where(F.col("reason").isNull()).select(*TEXT_ORDER, *REPORT_FIELDS)
        write_reports(build_reports(valid, TEXT_ORDER, which, min_avg_mph, chunk_width_s=chunk_width_s), output_folder, single_file)
    finally:
        runtime.remove_own_folder(spark, staged_path)
    return read_fanout(spark, output_folder, which)


def traffic_reports_job(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    on_error: str = "fail",
    min_avg_mph: float | None = None,
    single_file: bool = True,
    chunk_width_s: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """The main job: speed fines, average speed and accidents from landed lines.

    ``input_folder`` holds the ``report_lines`` and ``report_files`` tables.
    Returns every written row with a ``report`` column.
    """
    return run_line_reports(
        spark, input_folder, output_folder,
        [SPEED_REPORT, AVG_SPEED_REPORT, ACCIDENT_REPORT], on_error, min_avg_mph, single_file=single_file, chunk_width_s=chunk_width_s,
    )


def speed_fines_job(
    spark: SparkSession, input_folder: str, output_folder: str, on_error: str = "fail",
    limit: int = SPEED_LIMIT_MPH, single_file: bool = True,
) -> DataFrame:
    """Speed fines alone: validated lines in, ``speedfines.csv`` out."""
    run_line_reports(spark, input_folder, output_folder, [SPEED_REPORT], on_error, limit=limit, single_file=single_file)
    return read_report(spark, output_folder, SPEED_REPORT)


def avg_speed_job(
    spark: SparkSession, input_folder: str, output_folder: str, on_error: str = "fail",
    min_avg_mph: float | None = None, single_file: bool = True, chunk_width_s: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Average speed alone: every covering pass (or only faster than ``min_avg_mph``)."""
    run_line_reports(spark, input_folder, output_folder, [AVG_SPEED_REPORT], on_error, min_avg_mph, single_file=single_file, chunk_width_s=chunk_width_s)
    return read_report(spark, output_folder, AVG_SPEED_REPORT)


def accidents_job(
    spark: SparkSession, input_folder: str, output_folder: str, on_error: str = "fail",
    single_file: bool = True, chunk_width_s: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Accidents alone: validated lines in, ``accidents.csv`` out."""
    run_line_reports(spark, input_folder, output_folder, [ACCIDENT_REPORT], on_error, single_file=single_file, chunk_width_s=chunk_width_s)
    return read_report(spark, output_folder, ACCIDENT_REPORT)


def report_fanout(
    spark: SparkSession, reports: DataFrame, output_folder: str, single_file: bool = True,
    chunk_width_s: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Write all three reports from typed reports with one scan of the input.

    The columns the reports need are persisted (memory, spilling to disk) and
    filled by one scan before the three writes run concurrently from it; a
    lost cached block is recomputed from the input.  Returns the written rows
    read back, with a ``report`` column.
    """
    # No report looks at moving vehicles under the limit outside the zone.
    wanted = (F.col("speed") > SPEED_LIMIT_MPH) | (F.col("speed") == 0) | F.col("seg").between(ZONE_FIRST_SEG, ZONE_LAST_SEG)
    needed = reports.where(wanted).select("seq", *REPORT_FIELDS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        needed.count()
        built = build_reports(needed, ("seq",), [SPEED_REPORT, AVG_SPEED_REPORT, ACCIDENT_REPORT], chunk_width_s=chunk_width_s)
        write_reports(built, output_folder, single_file)
    finally:
        needed.unpersist()
    return read_fanout(spark, output_folder, [SPEED_REPORT, AVG_SPEED_REPORT, ACCIDENT_REPORT])


def report_fanout_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    out = runtime.scratch_path(spark, "report_fanout")
    return report_fanout(spark, tables.position_reports(spark, folder), out)


def traffic_reports_job_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The main job over a table folder, quarantining bad lines so the reports cover the rest."""
    return traffic_reports_job(spark, folder, runtime.scratch_path(spark, "traffic_reports"), "quarantine")


def speed_fines_job_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return speed_fines_job(spark, folder, runtime.scratch_path(spark, "speed_fines_job"), "quarantine")


def avg_speed_job_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return avg_speed_job(spark, folder, runtime.scratch_path(spark, "avg_speed_job"), "quarantine")


def accidents_job_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return accidents_job(spark, folder, runtime.scratch_path(spark, "accidents_job"), "quarantine")


def _fanout_sql(speed_sql: str, avg_sql: str, accident_sql: str) -> str:
    return f"""
SELECT 'speedfines' AS report, time_s AS time1, CAST(NULL AS INTEGER) AS time2, vid, xway, seg, dir,
       speed, CAST(NULL AS DOUBLE) AS avg_speed, CAST(NULL AS BIGINT) AS pos
FROM ({speed_sql})
UNION ALL
SELECT 'avgspeedfines', time1, time2, vid, xway, NULL, dir, NULL, avg_speed, NULL FROM ({avg_sql})
UNION ALL
SELECT 'accidents', time1, time2, vid, xway, seg, dir, NULL, NULL, pos FROM ({accident_sql})
"""


def _over_lines(sql: str, order: str = "landed_at, file_id, line_no") -> str:
    """A report's SQL over parsed valid lines, ties broken by ``order``."""
    from roadwatch.plans.ingest import PARSED_LINES_SQL

    lines = f"""(SELECT p.*, f.landed_at FROM ({PARSED_LINES_SQL}) p
                JOIN report_files f USING (file_id) WHERE p.reason IS NULL)"""
    return sql.replace("FROM position_reports", f"FROM {lines}").replace(
        "ORDER BY time_s, seq", f"ORDER BY time_s, {order}"
    )


def _job_sql():
    from roadwatch.plans.accidents import ACCIDENTS_SQL
    from roadwatch.plans.speed import SPEED_FINES_SQL
    from roadwatch.plans.zone import AVG_SPEED_SQL

    return (
        _fanout_sql(SPEED_FINES_SQL, AVG_SPEED_SQL, ACCIDENTS_SQL),
        _fanout_sql(_over_lines(SPEED_FINES_SQL), _over_lines(AVG_SPEED_SQL), _over_lines(ACCIDENTS_SQL)),
        _over_lines(SPEED_FINES_SQL),
        _over_lines(AVG_SPEED_SQL),
        _over_lines(ACCIDENTS_SQL),
        _fanout_sql(*(_over_lines(sql, "file_id, line_no, line_id").replace("p.*, f.landed_at", "p.*").replace("JOIN report_files f USING (file_id)", "") for sql in (SPEED_FINES_SQL, AVG_SPEED_SQL, ACCIDENTS_SQL))),
    )


# The jobs stated in SQL over the table views, for tests (quarantine mode for
# the line jobs: the reports cover the valid lines).
(
    REPORT_FANOUT_SQL,
    TRAFFIC_REPORTS_JOB_SQL,
    SPEED_FINES_JOB_SQL,
    AVG_SPEED_JOB_SQL,
    ACCIDENTS_JOB_SQL,
    TRAFFIC_REPORTS_FROM_TEXT_SQL,
) = _job_sql()
