"""Report changes by landing date against reports made anew for every date.  The lines are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from roadwatch.plans import jobs, report_changes

START = datetime(2026, 11, 2, 23, tzinfo=timezone.utc)
LINES = "line_id long, file_id long, line_no int, line string"
FILES = "file_id long, collector string, file_name string, landed_at timestamp"


@pytest.fixture
def landed(spark, tmp_path):
    """Files that land on several dates, some again with other lines, and some twice on one date."""
    draw = random.Random(8)
    files, lines = [], []
    for file_id in range(24):
        name = f"f{draw.randrange(14)}.csv"
        files.append((file_id, "c", name, START + timedelta(hours=5 * file_id)))
        first = 40 * draw.randrange(6)
        for line_no in range(1, 40):
            seg = 52 + line_no % 5
            speed = draw.choice((0, 0, 0, 70, 99))
            text = f"{30 * (first + line_no)},{draw.randrange(2)},{speed},0,1,0,{seg},{draw.choice((7, 7, 8)) if speed == 0 else 90 * line_no}"
            lines.append((len(lines), file_id, line_no, draw.choice((text, text, text, "junk"))))
    lines.append((9999, 777, 1, "1,1,99,0,1,0,52,9"))
    spark.createDataFrame(lines, LINES).write.parquet(f"{tmp_path}/in/report_lines.parquet")
    spark.createDataFrame(files, FILES).write.parquet(f"{tmp_path}/in/report_files.parquet")
    return str(tmp_path)


def counted(rows):
    return Counter(tuple(row) for row in rows.collect())


def made_anew(spark, folder, files, day):
    """The reports over the latest landing of each file name up to a date."""
    latest = {}
    for row in files:
        if row["landed_at"].date() <= day:
            latest[row["file_name"]] = row["file_id"]
    here = f"{folder}/as-of-{day}"
    for table in ("report_lines", "report_files"):
        rows = spark.read.parquet(f"{folder}/in/{table}.parquet").where(F.col("file_id").isin(list(latest.values())))
        rows.write.parquet(f"{here}/{table}.parquet")
    return counted(jobs.traffic_reports_job(spark, here, f"{here}/out", "quarantine"))


def test_changes_up_to_a_date_add_up_to_its_reports(spark, landed):
    changes = report_changes.update_reports(spark, f"{landed}/in", f"{landed}/out")
    files = sorted(spark.read.parquet(f"{landed}/in/report_files.parquet").collect(), key=lambda row: (row["landed_at"], row["file_id"]))
    days = sorted({row["landed_at"].date() for row in files})
    assert {row["change"] for row in changes.collect()} == {"added", "withdrawn"}
    for day in days:
        assert counted(report_changes.reports_as_of(changes, day)) == made_anew(spark, landed, files, day)
    written = counted(jobs.read_fanout(spark, f"{landed}/out", jobs.REPORT_COLUMNS))
    assert written == counted(report_changes.reports_as_of(changes))
    by_day = f"{landed}/by-day"
    for day in (*days, days[2]):
        report_changes.update_reports(spark, f"{landed}/in", by_day, [day])
    assert counted(report_changes.read_changes(spark, by_day)) == counted(changes)
    assert counted(jobs.read_fanout(spark, by_day, jobs.REPORT_COLUMNS)) == written
