"""Stream forms of the reports: restarts, equality with batch, arrival order.

Feeds here are small made-up report landings written for the tests.
"""

from __future__ import annotations

import os
import random
import tempfile
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from roadwatch.plans import accidents, feed_quality, runs, speed, zone
from roadwatch.schema import FEED_SCHEMA
from roadwatch.streaming import batches, outputs
from roadwatch.streaming import feed as feeds
from roadwatch.streaming import jobs as sj

BASE = datetime(2026, 11, 2, tzinfo=timezone.utc)


def report(seq, time_s, vid, speed_, seg, pos, arrive_after=2, xway=0, dir_=0, lane=1):
    return (seq, time_s, vid, speed_, xway, lane, dir_, seg, pos, BASE + timedelta(seconds=time_s + arrive_after))


class Feed:
    """A feed folder to which landings are added one at a time."""

    def __init__(self, spark):
        self.spark = spark
        self.root = tempfile.mkdtemp(prefix="feed-", dir=tempfile.gettempdir())
        self.folder = f"{self.root}/feed"
        self.n = 0

    def land(self, rows):
        df = self.spark.createDataFrame(rows, FEED_SCHEMA)
        df.coalesce(1).write.parquet(f"{self.folder}/landing-{self.n:04d}")
        self.n += 1
        time.sleep(0.05)

    def end(self):
        feeds.write_end_of_feed(feeds.end_of_report_feed(self.spark), self.folder, f"landing-{self.n:04d}")
        self.n += 1
        time.sleep(0.05)

    def read(self):
        return feeds.read_report_feed(self.spark, self.folder)

    def run(self, **named):
        return sj.run_feed_outputs(self.read(), named, f"{self.root}/out", f"{self.root}/checkpoint")

    def dedup(self):
        return sj.run_updates(sj.dedup_stream(self.read()), f"{self.root}/out", f"{self.root}/checkpoint")

    def output(self, name="rows"):
        return self.spark.read.parquet(f"{self.root}/out/{name}").drop("batch_id")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_speed_fines_survive_a_restart(spark):
    f = Feed(spark)
    f.land([report(0, 0, 1, 95, 10, 100), report(1, 30, 1, 80, 10, 200)])
    run = lambda: sj.run_to_parquet(sj.speed_fines_stream(f.read()), f"{f.root}/out/rows", f"{f.root}/checkpoint")
    run()
    f.land([report(2, 60, 1, 91, 11, 300), report(3, 90, 1, 90, 11, 400)])
    run()
    run()
    assert rows(f.output()) == [(0, 1, 0, 10, 0, 95), (60, 1, 0, 11, 0, 91)]


def test_avg_speed_stream_equals_batch_with_late_report_and_restart(spark):
    # A pass of segments 52..56 whose middle report arrives an hour late, in a
    # later landing, plus a pass still open when the feed ends.
    early = [
        report(0, 0, 5, 70, 52, 83300),
        report(1, 30, 5, 70, 53, 84900),
        report(3, 90, 5, 70, 55, 88100),
        report(4, 120, 5, 70, 56, 89700),
    ]
    late = [report(2, 60, 5, 70, 54, 86500, arrive_after=3600)]
    open_pass = [report(5, 5000 + 30 * i, 6, 90, 52 + i, 83300 + 1600 * i, arrive_after=3700) for i in range(5)]
    f = Feed(spark)
    f.land(early)
    f.run(rows=outputs.zone_session_output(only_covering=True))
    assert not os.path.exists(f"{f.root}/out")
    f.land(late + open_pass)
    f.end()
    f.run(rows=outputs.zone_session_output(only_covering=True))
    batch = zone.avg_speed(spark.createDataFrame(early + late + open_pass, FEED_SCHEMA))
    assert rows(f.output()) == rows(batch)
    assert len(rows(batch)) == 2


def test_zone_sessions_stream_gap_of_exactly_180_seconds(spark):
    data = [report(i, t, 7, 60, 52 + i % 5, 83000 + i) for i, t in enumerate([0, 180, 361, 400])]
    f = Feed(spark)
    for r in data:
        f.land([r])
    f.end()
    f.run(rows=outputs.zone_session_output())
    got = [(r["time1"], r["time2"], r["n_reports"]) for r in f.output().orderBy("time1").collect()]
    assert got == [(0, 180, 2), (361, 400, 2)]


def test_accidents_follow_arrival_order(spark):
    # Four stopped reports at one position; the third arrives last.
    data = [
        report(0, 0, 9, 0, 5, 8000),
        report(1, 30, 9, 0, 5, 8000),
        report(3, 90, 9, 0, 5, 8000),
        report(2, 60, 9, 0, 5, 8000, arrive_after=500),
    ]
    f = Feed(spark)
    f.land(data[:2])
    f.run(rows=outputs.accident_output())
    f.land(data[2:])
    f.run(rows=outputs.accident_output())
    # The frame is the last four received: times 0, 30, 90, 60.
    assert rows(f.output()) == [(0, 60, 9, 0, 5, 0, 8000)]


def test_accident_and_run_streams_equal_batch_when_arrival_is_in_time_order(spark, sf0001):
    reports = spark.read.parquet(f"{sf0001}/position_reports.parquet")
    ordered = reports.withColumn(
        "arrived_at", F.timestamp_seconds(F.col("time_s").cast("long") + 1793577600 + 1)
    ).withColumn("seq", F.col("seq"))
    data = [tuple(r) for r in ordered.orderBy("arrived_at", "seq").collect()]
    cut = len(data) // 2
    for output, batch in [
        (outputs.accident_output(), accidents.accidents),
        (outputs.accident_output(strict=True), accidents.accidents_strict),
        (outputs.zone_run_fine_output(), runs.zone_run_fines),
        (outputs.late_report_output(), feed_quality.late_reports),
    ]:
        f = Feed(spark)
        f.land(data[:cut])
        f.run(rows=output)
        f.land(data[cut:])
        f.run(rows=output)
        want = batch(spark.createDataFrame(data, FEED_SCHEMA))
        assert rows(f.output()) == rows(want)


def test_dedup_stream_keeps_earliest_delivery(spark):
    first = report(10, 0, 3, 50, 7, 900)
    resent = (11, *first[1:-1], first[-1] + timedelta(seconds=60))
    redelivered = first
    # A report with a null lane; its copies must match it (null equal to null).
    no_lane = (20, 30, 3, 50, 0, None, 0, 7, 1800, BASE + timedelta(seconds=40))
    f = Feed(spark)
    f.land([resent, first, no_lane])
    f.land([redelivered])
    f.dedup()
    # Copies that arrive after a restart, and one new report.
    f.land([redelivered, (21, *no_lane[1:-1], no_lane[-1] + timedelta(seconds=5)), no_lane])
    f.land([report(12, 30, 3, 52, 7, 1900)])
    f.dedup()
    got = sorted((r["seq"], r["time_s"], r["lane"]) for r in batches.read_batches(spark, f"{f.root}/out", FEED_SCHEMA).collect())
    assert got == [(10, 0, 1), (12, 30, 1), (20, 30, None)]


def test_dedup_stream_equals_batch_dedup(spark, sf0001):
    reports = spark.read.parquet(f"{sf0001}/position_reports.parquet")
    data = [tuple(r) for r in reports.orderBy("arrived_at", "seq").collect()]
    cut = len(data) // 2
    f = Feed(spark)
    f.land(data[:cut])
    f.dedup()
    f.land(data[cut:])
    f.dedup()
    want = feed_quality.dedup_reports(spark.createDataFrame(data, FEED_SCHEMA))
    assert rows(batches.read_batches(spark, f"{f.root}/out", FEED_SCHEMA)) == rows(want)


def test_distinct_reports_need_no_state_store(spark):
    first = report(10, 0, 3, 50, 7, 900)
    no_lane = (20, 30, 3, 50, 0, None, 0, 7, 1800, BASE + timedelta(seconds=40))
    f = Feed(spark)
    for landed in ([(11, *first[1:-1], first[-1] + timedelta(seconds=60)), first, no_lane], [first, no_lane, report(12, 30, 3, 52, 7, 1900)]):
        f.land(landed)
        f.run(rows=outputs.distinct_report_output("rows"))
    assert sorted((r["seq"], r["time_s"], r["lane"]) for r in f.output().collect()) == [(10, 0, 1), (12, 30, 1), (20, 30, None)]
    assert not os.path.exists(f"{f.root}/checkpoint/source/state")


def test_stream_fanout_matches_batch_reports(spark, sf0001):
    reports = spark.read.parquet(f"{sf0001}/position_reports.parquet")
    data = [tuple(r) for r in reports.orderBy("arrived_at", "seq").collect()]
    f = Feed(spark)
    f.land(data)
    f.end()
    out = f"{f.root}/reports"
    sj.report_fanout_stream(f.read(), out, f"{f.root}/checkpoint")
    got = sj.read_report_outputs(spark, out)
    batch = spark.createDataFrame(data, FEED_SCHEMA)
    assert rows(got.where("report = 'speedfines'").select("time1", "vid", "xway", "seg", "dir", "speed")) == rows(
        speed.speed_fines(batch)
    )
    assert rows(
        got.where("report = 'avgspeedfines'").select("time1", "time2", "vid", "xway", "dir", "avg_speed")
    ) == rows(zone.avg_speed(batch))
    stream_acc = rows(got.where("report = 'accidents'").select("time1", "time2", "vid", "xway", "seg", "dir", "pos"))
    assert stream_acc == model_arrival_frames(data, False) != []


@pytest.mark.parametrize("mode", ["fail", "quarantine"])
def test_traffic_stream_error_modes(spark, mode):
    from roadwatch.sources.lines import InvalidReportLine

    root = tempfile.mkdtemp(prefix="lines-", dir=tempfile.gettempdir())
    lines = [
        (1, "a.csv", BASE, 1, 1, "0,1,95,0,1,0,10,16000"),
        (1, "a.csv", BASE, 2, 2, "30,1,95,0,1,0,10,17000"),
        (2, "b.csv", BASE + timedelta(seconds=60), 3, 1, "Time,VID,Spd,XWay,Lane,Dir,Seg,Pos"),
    ]
    spark.createDataFrame(lines, feeds.LINE_FEED_SCHEMA).coalesce(1).write.parquet(f"{root}/feed/landing-0000")
    stream = feeds.read_line_feed(spark, f"{root}/feed")
    if mode == "fail":
        with pytest.raises(Exception) as err:
            sj.traffic_reports_stream(stream, f"{root}/out", f"{root}/checkpoint", "fail")
        assert "Invalid field" in str(err.value) or isinstance(err.value, InvalidReportLine)
    else:
        sj.traffic_reports_stream(stream, f"{root}/out", f"{root}/checkpoint", "quarantine")
        rejected = spark.read.parquet(f"{root}/out/rejected_lines").collect()
        assert [(r["line_id"], r["reason"]) for r in rejected] == [(3, "Invalid field")]
        fines = spark.read.parquet(f"{root}/out/speedfines").count()
        assert fines == 2
        names = ("speedfines", "avgspeedfines", "accidents", "rejected_lines")
        assert all(os.path.isdir(f"{root}/checkpoint/{name}/finished") for name in names)


def model_arrival_frames(rows, strict):
    """Accident frames over each (vid, dir)'s reports in the order received."""
    out = []
    groups = {}
    for r in sorted(rows, key=lambda r: (r[9], r[0])):
        if r[2] is None:
            continue
        if not strict and r[3] != 0:
            continue
        groups.setdefault((r[2], r[6]), []).append(r)
        frame = groups[(r[2], r[6])][-4:]
        vals = [x[8] if x[3] == 0 else None for x in frame]
        if len(frame) == 4 and vals[-1] is not None and all(v == vals[-1] for v in vals):
            out.append((frame[0][1], r[1], r[2], r[4], r[7], r[6], r[8]))
    return sorted(out)


def model_arrival_runs(rows, least=5, limit=60):
    """Zone-run fines over each (vid, dir)'s reports in the order received."""
    out = []
    runs_ = {}
    for r in sorted(rows, key=lambda r: (r[9], r[0])):
        if r[2] is None or r[3] is None:
            continue
        key = (r[2], r[6])
        if r[7] is not None and 52 <= r[7] <= 56:
            run = runs_.get(key)
            runs_[key] = [r[1], 1, r[3]] if run is None else [run[0], run[1] + 1, run[2] + r[3]]
        else:
            run = runs_.pop(key, None)
            if run and run[1] >= least:
                mean = abs(run[2]) // run[1] * (1 if run[2] >= 0 else -1)
                if mean > limit:
                    out.append((run[0], r[1], r[2], r[4], r[6], mean))
    return sorted(out)


def test_arrival_order_streams_match_a_model(spark, sf0001):
    reports = spark.read.parquet(f"{sf0001}/position_reports.parquet")
    data = [tuple(r) for r in reports.orderBy("arrived_at", "seq").collect()]
    cut = len(data) // 2
    for output, model in [
        (outputs.accident_output(), lambda d: model_arrival_frames(d, False)),
        (outputs.accident_output(strict=True), lambda d: model_arrival_frames(d, True)),
        (outputs.zone_run_fine_output(), model_arrival_runs),
    ]:
        f = Feed(spark)
        f.land(data[:cut])
        f.run(rows=output)
        f.land(data[cut:])
        f.run(rows=output)
        assert rows(f.output()) == model(data)


def test_outputs_keep_their_own_batch_progress(spark):
    """A replayed micro-batch is skipped by an output that already holds it."""
    root = tempfile.mkdtemp(prefix="out-", dir=tempfile.gettempdir())
    first = spark.createDataFrame([(1,)], "x INT")
    again = spark.createDataFrame([(2,), (3,)], "x INT")
    sj.write_batch_once(spark, first, f"{root}/speedfines", 0)
    sj.write_batch_once(spark, again, f"{root}/speedfines", 0)
    sj.write_batch_once(spark, again, f"{root}/speedfines", 1)
    got = sorted(r["x"] for r in spark.read.schema("x INT").parquet(f"{root}/speedfines").collect())
    assert got == [1, 2, 3]


def test_dedup_stream_keeps_no_python_state(spark):
    f = Feed(spark)
    f.land([report(1, 0, 3, 50, 7, 900)])
    stream = sj.dedup_stream(feeds.read_report_feed(spark, f.folder))
    plan = stream._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan
    assert "InPandas" not in plan and "Python" not in plan


def one_vehicle(n, seed):
    """Reports of one vehicle in the order received: stops, passes of the zone and late ones, made up for the test."""
    draw = random.Random(seed)
    data = []
    for i in range(n):
        seg = draw.choice((51, 52, 53, 54, 55, 56))
        data.append(report(i, 30 * i - draw.choice((0, 0, 0, 4000)), 1, draw.choice((0, 0, 0, 0, 99)), seg, draw.choice((7, 7, 7, 8)), 0))
    return [(*row[:9], BASE + timedelta(seconds=40 * i)) for i, row in enumerate(data)]


def test_one_vehicle_is_split_over_tasks_and_keeps_its_order(spark):
    data = one_vehicle(900, 5)
    f = Feed(spark)
    run_fines = outputs.zone_run_fine_output(min_reports=2, min_avg_mph=20, chunk_width_s=600)
    for first in range(0, 900, 300):
        f.land(data[first : first + 300])
        f.run(stops=outputs.accident_output(chunk_width_s=600), fines=run_fines)
    assert rows(f.output("stops")) == model_arrival_frames(data, False) != []
    assert rows(f.output("fines")) == model_arrival_runs(data, 2, 20) != []


def test_landed_rows_are_read_once_for_all_outputs(spark):
    f = Feed(spark)
    f.land(one_vehicle(100, 1))
    query = sj.report_fanout_stream(f.read(), f"{f.root}/out", f"{f.root}/checkpoint")
    assert sum(progress.numInputRows for progress in query.recentProgress) == 100


def test_an_output_that_fails_resumes_alone(spark):
    f = Feed(spark)
    seen = []

    def counting(batch, carried):
        seen.append(batch.number)
        return outputs.speed_fine_output()(batch, carried)

    def failing(batch, carried):
        raise ValueError("made to fail")

    data = one_vehicle(200, 2)
    f.land(data[:100])
    f.run(steady=counting, weak=outputs.accident_output())
    f.land(data[100:])
    with pytest.raises(Exception, match="made to fail"):
        f.run(steady=counting, weak=failing)
    f.run(steady=counting, weak=outputs.accident_output())
    assert seen == [0, 1]
    assert rows(f.output("weak")) == model_arrival_frames(data, False)
    assert rows(f.output("steady")) == rows(speed.speed_fines(spark.createDataFrame(data, FEED_SCHEMA)))


def test_offence_counts_survive_a_stop_in_the_middle_of_a_batch(spark, monkeypatch):
    f = Feed(spark)
    data = one_vehicle(300, 3)
    run = lambda: sj.vehicle_offences_stream(f.read(), f"{f.root}/out", f"{f.root}/checkpoint")
    assert sj.vehicle_offence_counts(spark, f"{f.root}/checkpoint").count() == 0
    f.land(data[:150])
    run()
    before = rows(sj.vehicle_offence_counts(spark, f"{f.root}/checkpoint"))
    assert before == [(1, sum(r[3] > 90 for r in data[:150]), 0, len(model_arrival_frames(data[:150], False)))]
    f.land(data[150:])
    finish = batches.Progress.finish

    def stop(self, number, step):
        if self.folder.endswith(sj.OFFENCES):
            step.carry.write.mode("overwrite").parquet(batches.batch_folder(f"{self.folder}/carry", number))
            raise RuntimeError("stopped before the record")
        finish(self, number, step)

    with monkeypatch.context() as patched:
        patched.setattr(batches.Progress, "finish", stop)
        with pytest.raises(Exception, match="stopped before the record"):
            run()
    assert rows(sj.vehicle_offence_counts(spark, f"{f.root}/checkpoint")) == before
    run()
    fines = sum(r[3] > 90 for r in data)
    assert rows(sj.vehicle_offence_counts(spark, f"{f.root}/checkpoint")) == [(1, fines, 0, len(model_arrival_frames(data, False)))]


def test_sessions_are_written_once_they_can_no_longer_grow(spark):
    f = Feed(spark)
    output = outputs.zone_session_output(allowed_lateness_s=600, chunk_width_s=100)
    f.land([report(i, 50 * i, 4, 60, 53, 100 + i) for i in range(12)])
    f.run(rows=output)
    assert f.output().count() == 0
    f.land([report(20, 700, 4, 60, 54, 150), report(21, 1400, 5, 60, 54, 10)])
    f.run(rows=output)
    assert f.output().count() == 0
    f.land([report(22, 1600, 5, 60, 54, 20)])
    f.run(rows=output)
    assert [(r.vid, r.time1, r.time2, r.n_reports) for r in f.output().collect()] == [(4, 0, 700, 13)]
    f.end()
    f.run(rows=output)
    assert sorted((r.vid, r.time1, r.time2) for r in f.output().collect()) == [(4, 0, 700), (5, 1400, 1400), (5, 1600, 1600)]
