"""Landing report files into typed tables, and monitoring the landings.

Collectors drop delimited files; each landed file is one ``report_files`` row
and its lines are ``report_lines`` rows.  A file can land twice (same name, a
later landing).  These jobs:

* land every file as one typed reports table, invalid lines quarantined;
* upsert landings into a table keyed by file name, so a re-landed file
  replaces its earlier landing instead of doubling it;
* list re-landed files and whether their copies agree;
* measure how late files land after the reports they hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch import runtime
from roadwatch.schema import REPORT_FIELDS, TIME_BASE_EPOCH_S
from roadwatch.sources import tables
from roadwatch.plans.ingest import PARSED_LINES_SQL
from roadwatch.sources.lines import attach_files, parse_lines, select_where

LANDED_COLUMNS = ["line_id", "file_id", "file_name", "landed_at", "line_no", *REPORT_FIELDS]
QUARANTINE_COLUMNS = ["line_id", "file_id", "line_no", "line", "reason"]
MERGED_COLUMNS = ["file_name", "file_id", "landed_at", "line_no", *REPORT_FIELDS]

# Number of hash buckets of the file-keyed table; a merge rewrites only the
# buckets that hold a file of the batch.
DEFAULT_MERGE_BUCKETS = 64


def land_reports_table(
    lines: DataFrame, files: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Write every valid line as a typed table and every invalid one aside.

    The table holds line_id, file_id, file_name, landed_at, line_no and the
    eight report fields; the quarantine holds line_id, file_id, line_no, line
    and reason.  Both targets are replaced, so a rerun gives the same table.
    Returns the table as written.
    """
    parsed = parse_lines(attach_files(lines, files, ["file_name", "landed_at"]))
    select_where(parsed, F.col("reason").isNull(), LANDED_COLUMNS).write.mode(
        "overwrite"
    ).parquet(table_path)
    select_where(parsed, F.col("reason").isNotNull(), QUARANTINE_COLUMNS).write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    return lines.sparkSession.read.parquet(table_path)


def _bucket(col, n_buckets: int):
    return F.pmod(F.xxhash64(col), F.lit(n_buckets)).cast("int")


def _replace_buckets(spark: SparkSession, rows: DataFrame, target: str, staging: str) -> None:
    """Replace the buckets present in ``rows`` inside ``target``.

    ``rows`` is written to ``staging`` first because it may be derived from
    ``target`` itself, which Spark cannot read and overwrite in one job.
    """
    rows.write.mode("overwrite").partitionBy("bucket").parquet(staging)
    (
        spark.read.schema(rows.schema).parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(target)
    )


def merge_report_files(
    lines: DataFrame,
    files: DataFrame,
    table_path: str,
    quarantine_path: str,
    n_buckets: int = DEFAULT_MERGE_BUCKETS,
) -> DataFrame:
    """Apply a batch of landed files to a table keyed by file name.

    Within the batch and against what was applied before, the latest landing
    of each file name (greatest landed_at, ties by greatest file_id) wins and
    its valid lines replace every row of that name; applying an older landing
    again changes nothing.  The table's landing manifest (one row per file
    name, kept under ``<table>/_landings``) records the winner even when it
    has no valid line.  Invalid lines of every landing of the batch replace
    that landing's earlier quarantine rows.

    The table and quarantine are hash-bucketed (by file name, by file id);
    only the buckets touched by the batch are rewritten, through Spark's
    dynamic partition overwrite.  A touched bucket that ends up empty keeps
    one placeholder row with a null file name, which :func:`read_merged_table`
    drops.  The manifest records the number of buckets, and a merge with another
    number is refused.  Returns the table after the merge.
    """
    spark = lines.sparkSession
    manifest_path = f"{table_path.rstrip('/')}/_landings"
    staging = runtime.scratch_path(spark, "merge_report_files")
    landing = F.struct("landed_at", "file_id")

    batch = files.select("file_id", "file_name", "landed_at").withColumn(
        "bucket", _bucket(F.col("file_name"), n_buckets)
    )
    latest = batch.groupBy("file_name", "bucket").agg(F.max(landing).alias("_l")).select(
        "file_name", "bucket", F.col("_l.landed_at").alias("landed_at"), F.col("_l.file_id").alias("file_id")
    )
    manifest_schema = "file_name STRING, landed_at TIMESTAMP, file_id BIGINT, n_buckets INT, bucket INT"
    has_table = runtime.path_exists(spark, manifest_path)
    if has_table:
        other = spark.read.schema(manifest_schema).parquet(manifest_path).where(F.col("n_buckets") != n_buckets).first()
        if other:
            raise ValueError(f"the table has {other.n_buckets} buckets, not {n_buckets}: {table_path}")
        old = spark.read.schema(manifest_schema).parquet(manifest_path).select(
            "file_name", F.struct("landed_at", "file_id").alias("_old")
        )
        winners = latest.join(old, "file_name", "left").where(
            F.col("_old").isNull() | (F.struct("landed_at", "file_id") >= F.col("_old"))
        ).drop("_old")
    else:
        winners = latest
    touched = winners.select("bucket").distinct()

    parsed = parse_lines(attach_files(lines, batch, ["file_name", "landed_at", "bucket"]))
    new_rows = select_where(parsed, F.col("reason").isNull(), [*MERGED_COLUMNS, "bucket"]).join(
        winners.select("file_id"), "file_id", "left_semi"
    )
    if has_table:
        kept = (
            spark.read.schema(new_rows.schema).parquet(table_path)
            .where(F.col("file_name").isNotNull())
            .join(touched, "bucket", "left_semi")
            .join(winners.select("file_name"), "file_name", "left_anti")
            .select(*MERGED_COLUMNS, "bucket")
        )
        kept_manifest = (
            spark.read.schema(manifest_schema).parquet(manifest_path)
            .join(touched, "bucket", "left_semi")
            .join(winners.select("file_name"), "file_name", "left_anti")
        )
    else:
        kept = None
        kept_manifest = None
    table_rows = new_rows if kept is None else kept.unionByName(new_rows)
    placeholders = touched.join(table_rows.select("bucket").distinct(), "bucket", "left_anti").select(
        *[F.lit(None).cast(t).alias(c) for c, t in _merged_types(new_rows)], "bucket"
    )
    table_rows = table_rows.unionByName(placeholders)
    manifest_rows = winners.select("file_name", "landed_at", "file_id", F.lit(n_buckets).alias("n_buckets"), "bucket")
    if kept_manifest is not None:
        manifest_rows = kept_manifest.select(*manifest_rows.columns).unionByName(manifest_rows)

    rejects = select_where(parsed, F.col("reason").isNotNull(), QUARANTINE_COLUMNS).withColumn(
        "bucket", _bucket(F.col("file_id"), n_buckets)
    )
    if runtime.path_exists(spark, quarantine_path):
        q_touched = batch.select(_bucket(F.col("file_id"), n_buckets).alias("bucket")).distinct()
        kept_q = (
            spark.read.schema(rejects.schema).parquet(quarantine_path)
            .where(F.col("line_id").isNotNull())
            .join(q_touched, "bucket", "left_semi")
            .join(batch.select("file_id"), "file_id", "left_anti")
            .select(*QUARANTINE_COLUMNS, "bucket")
        )
        rejects = kept_q.unionByName(rejects)

    # Write the table first and the manifest last: a merge interrupted in
    # between is repaired by applying the same batch again.
    try:
        _replace_buckets(spark, table_rows, table_path, f"{staging}/table")
        _replace_buckets(spark, rejects, quarantine_path, f"{staging}/quarantine")
        _replace_buckets(spark, manifest_rows, manifest_path, f"{staging}/landings")
    finally:
        runtime.remove_own_folder(spark, staging)
    return read_merged_table(spark, table_path)


def _merged_types(df: DataFrame) -> list[tuple[str, str]]:
    types = dict(df.dtypes)
    return [(c, types[c]) for c in MERGED_COLUMNS]


MERGED_SCHEMA = (
    "file_name STRING, file_id BIGINT, landed_at TIMESTAMP, line_no INT, time_s INT, vid INT, speed INT, "
    "xway INT, lane INT, dir INT, seg INT, pos BIGINT, bucket INT"
)


def read_merged_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The file-keyed table: one row per valid line of each file's latest landing."""
    return spark.read.schema(MERGED_SCHEMA).parquet(table_path).where(F.col("file_name").isNotNull()).select(*MERGED_COLUMNS)


def relanded_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """File names that landed more than once, and whether the copies agree.

    same_lines is true when every landing holds the same line texts in the
    order of line_no.  Compared exactly and without collecting any file: per
    file name and place in that order, the line must occur once per landing
    with one text.
    """
    landing = F.struct("landed_at", "file_id")
    repeated = (
        files.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_landings"),
            F.min(landing).alias("_first"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("n_landings") >= 2)
    )
    copies = files.select("file_id", "file_name").join(
        repeated.select("file_name", "n_landings"), "file_name", "left_semi"
    )
    in_order = Window.partitionBy("file_id").orderBy("line_no", "line")
    per_line = (
        lines.select("file_id", "line_no", "line")
        .join(copies, "file_id", "left_semi")
        .withColumn("_place", F.row_number().over(in_order))
        .join(copies, "file_id")
        .groupBy("file_name", "_place")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count("line").alias("_texts"),
            F.min("line").alias("_lo"),
            F.max("line").alias("_hi"),
        )
    )
    one_text = (F.col("_texts") == 0) | ((F.col("_texts") == F.col("_n")) & (F.col("_lo") == F.col("_hi")))
    agree = (
        per_line.join(repeated.select("file_name", "n_landings"), "file_name")
        .groupBy("file_name")
        .agg(F.bool_and((F.col("_n") == F.col("n_landings")) & one_text).alias("_same"))
    )
    return repeated.join(agree, "file_name", "left").select(
        "file_name",
        "n_landings",
        F.col("_first.file_id").alias("first_file_id"),
        "first_landed_at",
        "last_landed_at",
        F.coalesce(F.col("_same"), F.lit(True)).alias("same_lines"),
    )


def file_landing_delay(
    lines: DataFrame, files: DataFrame, base_epoch_s: int = TIME_BASE_EPOCH_S
) -> DataFrame:
    """How late each landed file arrives after the newest report it holds.

    One row per file: file_id, file_name, landed_at, n_lines, n_valid,
    min_time_s, max_time_s (over valid lines) and delay_s = whole seconds from
    the instant of max_time_s to landed_at, rounded down.  The time columns
    are null for a file without a valid line.
    """
    parsed = parse_lines(lines)
    valid = F.col("reason").isNull()
    per_file = parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.min(F.when(valid, F.col("time_s"))).alias("min_time_s"),
        F.max(F.when(valid, F.col("time_s"))).alias("max_time_s"),
    )
    out = files.select("file_id", "file_name", "landed_at").join(per_file, "file_id", "left")
    report_us = (F.col("max_time_s").cast("long") + F.lit(base_epoch_s)) * F.lit(1_000_000)
    delay = F.floor((F.unix_micros("landed_at") - report_us) / F.lit(1_000_000)).cast("long")
    return out.select(
        "file_id",
        "file_name",
        "landed_at",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("n_valid", F.lit(0)).alias("n_valid"),
        "min_time_s",
        "max_time_s",
        delay.alias("delay_s"),
    )


def land_reports_table_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    out = runtime.scratch_path(spark, "land_reports_table")
    return land_reports_table(
        tables.report_lines(spark, folder),
        tables.report_files(spark, folder),
        f"{out}/reports",
        f"{out}/quarantine",
    )


def merge_report_files_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    out = runtime.scratch_path(spark, "merge_report_files")
    return merge_report_files(
        tables.report_lines(spark, folder),
        tables.report_files(spark, folder),
        f"{out}/reports",
        f"{out}/quarantine",
    )


def relanded_files_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return relanded_files(tables.report_lines(spark, folder), tables.report_files(spark, folder))


def file_landing_delay_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return file_landing_delay(tables.report_lines(spark, folder), tables.report_files(spark, folder))


RELANDED_FILES_SQL = """
WITH r AS (
  SELECT file_name, count(*) AS n_landings, arg_min(file_id, (landed_at, file_id)) AS first_file_id,
         min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM report_files GROUP BY file_name HAVING count(*) >= 2
), c AS (
  SELECT f.file_name, f.file_id,
         coalesce((SELECT list(line ORDER BY line_no, line) FROM report_lines l WHERE l.file_id = f.file_id), []) AS lines
  FROM report_files f WHERE f.file_name IN (SELECT file_name FROM r)
)
SELECT r.file_name, r.n_landings, r.first_file_id, r.first_landed_at, r.last_landed_at,
       (SELECT count(DISTINCT lines) = 1 FROM c WHERE c.file_name = r.file_name) AS same_lines
FROM r
"""

_FILE_LANDING_DELAY_SQL_TEMPLATE = """
WITH p AS ({parsed}),
agg AS (
  SELECT file_id, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
         min(time_s) FILTER (WHERE reason IS NULL) AS min_time_s,
         max(time_s) FILTER (WHERE reason IS NULL) AS max_time_s
  FROM p GROUP BY file_id
)
SELECT f.file_id, f.file_name, f.landed_at, coalesce(a.n_lines, 0) AS n_lines,
       coalesce(a.n_valid, 0) AS n_valid, a.min_time_s, a.max_time_s,
       CAST(floor((epoch_us(f.landed_at) - (CAST(a.max_time_s AS BIGINT) + 1793577600) * 1000000) / 1000000.0) AS BIGINT) AS delay_s
FROM report_files f LEFT JOIN agg a USING (file_id)
"""

FILE_LANDING_DELAY_SQL = _FILE_LANDING_DELAY_SQL_TEMPLATE.format(parsed=PARSED_LINES_SQL)

LAND_REPORTS_TABLE_SQL = f"""
SELECT p.line_id, p.file_id, f.file_name, f.landed_at, p.line_no,
       p.time_s, p.vid, p.speed, p.xway, p.lane, p.dir, p.seg, p.pos
FROM ({PARSED_LINES_SQL}) p JOIN report_files f USING (file_id)
WHERE p.reason IS NULL
"""

MERGE_REPORT_FILES_SQL = f"""
WITH latest AS (
  SELECT file_name, arg_max(file_id, (landed_at, file_id)) AS file_id
  FROM report_files GROUP BY file_name
)
SELECT f.file_name, p.file_id, f.landed_at, p.line_no,
       p.time_s, p.vid, p.speed, p.xway, p.lane, p.dir, p.seg, p.pos
FROM ({PARSED_LINES_SQL}) p JOIN report_files f USING (file_id)
WHERE p.reason IS NULL AND p.file_id IN (SELECT file_id FROM latest)
"""
