"""Landing merges and report jobs: replacement, idempotence, error policy, outputs.

Files and lines here are made up for the tests.
"""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from roadwatch.plans import jobs, landing
from roadwatch.sources.lines import InvalidReportLine

BASE = datetime(2026, 11, 3, tzinfo=timezone.utc)
FILES_SCHEMA = "file_id BIGINT, collector STRING, file_name STRING, landed_at TIMESTAMP"
LINES_SCHEMA = "line_id BIGINT, file_id BIGINT, line_no INT, line STRING"


def files_df(spark, rows):
    return spark.createDataFrame(rows, FILES_SCHEMA)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINES_SCHEMA)


def table_rows(df):
    return sorted((r["file_name"], r["file_id"], r["line_no"], r["time_s"]) for r in df.collect())


@pytest.fixture()
def landings(spark):
    files = [
        (1, "c1", "in/c1/a.csv", BASE),
        (2, "c1", "in/c1/b.csv", BASE + timedelta(minutes=1)),
        (3, "c1", "in/c1/a.csv", BASE + timedelta(hours=2)),  # a re-landing of a.csv
        (4, "c1", "in/c1/b.csv", BASE + timedelta(hours=3)),  # b.csv again, now all bad
    ]
    lines = [
        (10, 1, 1, "100,1,50,0,1,0,10,16000"),
        (11, 1, 2, "130,1,50,0,1,0,10,16500"),
        (20, 2, 1, "200,2,60,0,1,0,11,17000"),
        (30, 3, 1, "100,1,50,0,1,0,10,16000"),
        (31, 3, 2, "130,1,50,0,1,0,10,16500"),
        (32, 3, 3, "160,1,50,0,1,0,10,17000"),
        (40, 4, 1, "not a report"),
    ]
    return files_df(spark, files), lines_df(spark, lines)


def test_merge_replaces_earlier_landings_in_any_batching(spark, landings):
    files, lines = landings
    root = tempfile.mkdtemp(prefix="merge-", dir=tempfile.gettempdir())
    table, quarantine = f"{root}/table", f"{root}/quarantine"
    # First batch: the first landings only.
    landing.merge_report_files(lines, files.where("file_id <= 2"), table, quarantine)
    assert table_rows(landing.read_merged_table(spark, table)) == [
        ("in/c1/a.csv", 1, 1, 100), ("in/c1/a.csv", 1, 2, 130), ("in/c1/b.csv", 2, 1, 200),
    ]
    # Second batch: the re-landings; b.csv's latest landing has no valid line.
    landing.merge_report_files(lines, files.where("file_id > 2"), table, quarantine)
    after = table_rows(landing.read_merged_table(spark, table))
    assert after == [("in/c1/a.csv", 3, 1, 100), ("in/c1/a.csv", 3, 2, 130), ("in/c1/a.csv", 3, 3, 160)]
    # Applying an older landing again changes nothing; so does the whole set.
    landing.merge_report_files(lines, files.where("file_id = 1"), table, quarantine)
    landing.merge_report_files(lines, files, table, quarantine)
    assert table_rows(landing.read_merged_table(spark, table)) == after
    # All at once gives the same table.
    other = tempfile.mkdtemp(prefix="merge-", dir=tempfile.gettempdir())
    landing.merge_report_files(lines, files, f"{other}/table", f"{other}/quarantine")
    assert table_rows(landing.read_merged_table(spark, f"{other}/table")) == after
    q = spark.read.schema("line_id BIGINT, reason STRING, bucket INT").parquet(quarantine).collect()
    assert [(r["line_id"], r["reason"]) for r in q] == [(40, "Invalid record")]


def test_relanded_files_compare_line_lists(spark, landings):
    files, lines = landings
    got = {r["file_name"]: r for r in landing.relanded_files(lines, files).collect()}
    assert set(got) == {"in/c1/a.csv", "in/c1/b.csv"}
    assert got["in/c1/a.csv"]["same_lines"] is False  # the re-landing has one more line
    assert got["in/c1/a.csv"]["first_file_id"] == 1
    assert got["in/c1/b.csv"]["n_landings"] == 2
    same = files_df(spark, [(1, "c", "x.csv", BASE), (2, "c", "x.csv", BASE + timedelta(hours=1))])
    same_lines = lines_df(spark, [(1, 1, 1, "a"), (2, 1, 2, "b"), (3, 2, 1, "a"), (4, 2, 2, "b")])
    assert landing.relanded_files(same_lines, same).collect()[0]["same_lines"] is True


def write_input(spark, root, lines):
    files = files_df(spark, [(1, "c1", "in/c1/a.csv", BASE)])
    files.write.parquet(f"{root}/report_files.parquet")
    lines_df(spark, lines).write.parquet(f"{root}/report_lines.parquet")


def test_job_fail_mode_writes_nothing(spark):
    root = tempfile.mkdtemp(prefix="job-", dir=tempfile.gettempdir())
    write_input(spark, root, [(1, 1, 1, "0,1,95,0,1,0,10,16000"), (2, 1, 2, "0,1,95,0,1,0,10")])
    out = f"{root}/out"
    with pytest.raises(InvalidReportLine, match="^Invalid record: 0,1,95,0,1,0,10$"):
        jobs.traffic_reports_job(spark, root, out)
    assert not os.path.exists(out)


def test_job_checks_locations_before_reading(spark):
    with pytest.raises(ValueError):
        jobs.traffic_reports_job(spark, "  ", "/tmp/x")
    with pytest.raises(ValueError):
        jobs.traffic_reports_job(spark, "/tmp", "")
    with pytest.raises(FileNotFoundError):
        jobs.traffic_reports_job(spark, tempfile.mkdtemp(prefix="empty-"), "/tmp/never-written")


def test_job_writes_single_part_files_and_reruns_identically(spark):
    root = tempfile.mkdtemp(prefix="job-", dir=tempfile.gettempdir())
    write_input(
        spark, root,
        [(i, 1, i, f"{30 * i},1,{95 if i % 2 else 0},0,1,0,5,8000") for i in range(1, 12)] + [(99, 1, 99, "junk")],
    )
    out = f"{root}/out"
    first = sorted(tuple(r) for r in jobs.traffic_reports_job(spark, root, out, on_error="quarantine").collect())
    for report in ("speedfines", "avgspeedfines", "accidents"):
        parts = glob.glob(f"{out}/{report}.csv/part-*")
        assert len(parts) == 1, report
    again = sorted(tuple(r) for r in jobs.traffic_reports_job(spark, root, out, on_error="quarantine").collect())
    assert first == again
    assert [r["line_id"] for r in spark.read.parquet(f"{out}/rejected_lines").collect()] == [99]
    with open(glob.glob(f"{out}/speedfines.csv/part-*")[0]) as fh:
        written = sorted(line.strip() for line in fh)
    assert written[0] == "150,1,0,5,0,95" and "30,1,0,5,0,95" in written and len(written) == 6


def test_job_over_text_files(spark):
    """The main job over a plain delimited text file, as collectors write them."""
    from golden_text import GOLDEN_TEXT

    root = tempfile.mkdtemp(prefix="text-", dir=tempfile.gettempdir())
    with open(f"{root}/traffic.csv", "w", newline="") as fh:
        fh.write(GOLDEN_TEXT)
    out = f"{root}/out"
    rows = jobs.traffic_reports_from_text(spark, f"{root}/traffic.csv", out, on_error="quarantine")
    got = sorted((r["report"], r["time1"], r["vid"]) for r in rows.collect())
    assert ("speedfines", 60, 1) in got and ("speedfines", 90, 1) in got
    assert sum(1 for g in got if g[0] == "avgspeedfines") == 3
    assert sum(1 for g in got if g[0] == "accidents") == 3
    rejected = spark.read.parquet(f"{out}/rejected_lines").collect()
    assert [r["reason"] for r in rejected] == ["Invalid field"]
    with pytest.raises(InvalidReportLine):
        jobs.traffic_reports_from_text(spark, f"{root}/traffic.csv", f"{root}/out2")


def test_text_lines_end_at_line_feeds_and_keep_their_place(spark, tmp_path):
    """A carriage return inside a line doesn't end it, and small read blocks change nothing."""
    stops = [f"{30 if i < 3 else 60},1,0,{i},1,0,5,8000" for i in range(6)]
    for name, lines in (("b.csv", stops[3:]), ("a.csv", ["7,1,99\r,0,1,0,5,9", *stops[:3]])):
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    found = []
    for size in ("128m", "20"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            out = f"{tmp_path}-out-{size}"
            rows = jobs.traffic_reports_from_text(spark, str(tmp_path), out, on_error="quarantine").collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        found.append(sorted(tuple(row) for row in rows))
        assert [row["line"] for row in spark.read.parquet(f"{out}/rejected_lines").collect()] == ["7,1,99\r,0,1,0,5,9"]
    # Highways show the order: ties at 60 s follow the lines of b.csv.
    assert found[0] == found[1] and [(row[1], row[2], row[4]) for row in found[0]] == [(30, 60, 3), (30, 60, 4), (30, 60, 5)]
