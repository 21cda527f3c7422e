"""Physical plans: pushdown, pruning, no Python on the batch path, shared scans."""

from __future__ import annotations

import re

import pytest

from roadwatch.operators import sequences
from roadwatch.plans import accidents, events, feed_quality, offences, runs, speed, zone
from roadwatch.sources import tables
from roadwatch.streaming import outputs
from roadwatch.streaming.batches import MicroBatch


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def static_plans(spark):
    """Plans without adaptive execution, so exchange reuse shows statically."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_speed_fines_is_a_pushed_down_scan(spark, sf001):
    plan = plan_of(speed.speed_fines(tables.position_reports(spark, sf001)))
    assert "Exchange" not in plan
    assert "GreaterThan(speed,90)" in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "lane" not in schema and "arrived_at" not in schema and "pos" not in schema


BATCH = [
    speed.speed_fines, speed.speed_fine_counts, speed.speed_fines_distinct, zone.zone_sessions,
    zone.avg_speed, zone.vehicle_trips, zone.zone_summary, accidents.accidents,
    accidents.accidents_strict, accidents.accident_episodes, accidents.accident_segments,
    runs.zone_runs, runs.zone_run_fines, feed_quality.dedup_reports, feed_quality.late_reports,
    offences.vehicle_offences,
]


@pytest.mark.parametrize("report", BATCH, ids=lambda f: f.__name__)
def test_no_python_in_batch_plans(spark, sf001, report):
    plan = plan_of(report(tables.position_reports(spark, sf001)))
    assert not re.search(r"Python|ArrowEval|InPandas|BatchEval", plan)


@pytest.mark.parametrize(
    "report",
    [accidents.accidents, accidents.accident_episodes, zone.zone_sessions],
    ids=lambda f: f.__name__,
)
def test_chunked_operators_scan_and_shuffle_rows_once(spark, sf001, static_plans, report):
    plan = plan_of(report(tables.position_reports(spark, sf001)))
    assert len(re.findall(r"FileScan parquet", plan)) == 1
    assert "ReusedExchange" in plan


def test_runs_shuffle_rows_once(spark, sf001, static_plans):
    plan = plan_of(runs.zone_runs(tables.position_reports(spark, sf001)))
    # One scan feeds the row shuffle; the other is a partial count per chunk.
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert len(scans) == 2
    assert any("xway" not in s for s in scans)


def assert_unneeded_rows_go_before_grouping(df):
    """Between the window over the rows and the first aggregate above it stands a filter."""
    steps = re.findall(r"(HashAggregate|SortAggregate|Filter|Window)\b", plan_of(df))
    assert steps[steps.index("Window") - 1] == "Filter"


def test_zone_runs_group_only_rows_that_matter(spark, sf001):
    assert_unneeded_rows_go_before_grouping(runs.zone_runs(tables.position_reports(spark, sf001)))


def test_zone_run_fines_group_only_rows_that_matter(spark, sf001):
    assert_unneeded_rows_go_before_grouping(runs.zone_run_fines(tables.position_reports(spark, sf001)))


def test_zone_run_fines_by_segments_group_only_rows_that_matter(spark, sf001):
    assert_unneeded_rows_go_before_grouping(runs.zone_run_fines_by_segments(tables.position_reports(spark, sf001)))


def test_streamed_zone_runs_group_only_rows_that_matter(spark, sf001):
    batch = MicroBatch(tables.position_reports(spark, sf001), 0, None, False, "", {})
    assert_unneeded_rows_go_before_grouping(outputs.zone_run_fine_output()(batch, None).rows)


def assert_tasks_follow_rows(monkeypatch, reports, report):
    """The window over the rows gets a task for every so many of them, whatever the session's setting."""
    n = reports.where("speed IS NOT NULL").count()
    for rows in (n // 20, n // 40):
        monkeypatch.setattr(sequences, "TASK_ROWS", rows)
        tasks = re.findall(r"hashpartitioning\(vid#\d+, dir#\d+, _chunk#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan_of(report(reports)))
        assert tasks == [str(1 + n // rows)]


def test_zone_run_fines_sort_few_rows_in_a_task(spark, sf001, monkeypatch):
    assert_tasks_follow_rows(monkeypatch, tables.position_reports(spark, sf001), runs.zone_run_fines)


def test_zone_run_fines_by_segments_sort_few_rows_in_a_task(spark, sf001, monkeypatch):
    assert_tasks_follow_rows(monkeypatch, tables.position_reports(spark, sf001), runs.zone_run_fines_by_segments)


def test_streamed_zone_run_fines_sort_few_rows_in_a_task(spark, sf001, monkeypatch):
    def fines(rows):
        return outputs.zone_run_fine_output()(MicroBatch(rows, 0, None, False, "", {}), None).rows

    assert_tasks_follow_rows(monkeypatch, tables.position_reports(spark, sf001), fines)


def test_event_sessions_use_session_windows(spark, sf001):
    plan = plan_of(events.event_covering_sessions(tables.events(spark, sf001)))
    assert "MergingSessions" in plan or "UpdatingSessions" in plan
