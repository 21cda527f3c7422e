"""Reports that come late, wide zones, and tables that keep their layout."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from roadwatch.plans import landing, late_drop, zone
from roadwatch.schema import FEED_SCHEMA
from roadwatch.streaming import feed, outputs
from roadwatch.streaming import jobs as stream_jobs

START = datetime(2026, 11, 2, tzinfo=timezone.utc)


def feed_rows(spark, reports):
    """Stopped or moving reports from (time_s, vid, speed, seg, pos, arrival second)."""
    names = ("time_s", "vid", "speed", "seg", "pos")
    rows = [
        {"seq": i, "xway": 0, "lane": 1, "dir": 0, "arrived_at": START + timedelta(seconds=at)} | dict(zip(names, report, strict=True))
        for i, (*report, at) in enumerate(reports)
    ]
    return spark.createDataFrame([tuple(row[name] for name in FEED_SCHEMA.fieldNames()) for row in rows], FEED_SCHEMA)


def one_by_one(reports):
    """Dropped reports and sessions, taking the reports one after the other."""
    clock, opened, closed, dropped = None, {}, [], []
    for row in reports:
        time_s, key = row["time_s"], (row["vid"], row["xway"], row["dir"])
        touched = [s for s in opened.get(key, []) if s["time1"] <= time_s + 180 and time_s <= s["time2"] + 180]
        if touched or clock is None or clock < time_s + 180:
            rest = [s for s in opened.get(key, []) if s not in touched]
            joined = {
                "time1": min([time_s, *(s["time1"] for s in touched)]), "time2": max([time_s, *(s["time2"] for s in touched)]),
                "n": 1 + sum(s["n"] for s in touched),
            }
            opened[key] = [*rest, joined]
        else:
            dropped.append((row["seq"], time_s, row["vid"], clock))
        clock = time_s if clock is None else max(clock, time_s)
        for key, sessions in opened.items():
            closed += [(key, s["time1"], s["time2"], s["n"]) for s in sessions if s["time2"] + 180 <= clock]
            opened[key] = [s for s in sessions if s["time2"] + 180 > clock]
    closed += [(key, s["time1"], s["time2"], s["n"]) for key, sessions in opened.items() for s in sessions]
    return sorted(dropped), sorted(closed)


def feed_out_of_order(seed, jump):
    """Made-up reports of few vehicles, many of them late and some far ahead."""
    draw = random.Random(seed)
    reports = []
    for i in range(700):
        late = draw.choice((0, 0, 0, 100, 170, 250, 400, 900, 3000))
        ahead = jump if draw.random() < 0.004 else 0
        reports.append((20 * i - late + ahead, draw.randrange(3), 50, draw.randrange(51, 57), i, 20 * i))
    return reports


@pytest.mark.parametrize(("seed", "jump"), [(1, 0), (2, 0), (3, 2000), (4, 100_000)])
def test_late_reports_are_dropped_as_one_by_one(spark, seed, jump):
    rows = feed_rows(spark, feed_out_of_order(seed, jump)).repartition(5)
    zone_rows = sorted((r.asDict() for r in zone.in_zone(rows).collect()), key=lambda r: r["seq"])
    dropped, sessions = one_by_one(zone_rows)
    found = late_drop.judged(late_drop.with_clock(late_drop.received_reports(rows, chunk_width_s=500)))
    assert sorted((r.seq, r.time_s, r.vid, r.clock_s) for r in found.where("dropped").collect()) == dropped != []
    made = late_drop.sessions_of(found).collect()
    assert sorted(((r.vid, r.xway, r.dir), r.time1, r.time2, r.n_reports) for r in made) == sessions


def test_a_stream_drops_the_same_reports_whatever_its_batches(spark, tmp_path):
    reports = feed_out_of_order(5, 1500)
    dropped, _ = one_by_one(sorted((r.asDict() for r in zone.in_zone(feed_rows(spark, reports)).collect()), key=lambda r: r["seq"]))
    whole, speeds = feed_rows(spark, reports), None
    for first, last in ((0, 90), (90, 400), (400, 700)):
        whole.where(f"seq >= {first} and seq < {last}").write.parquet(f"{tmp_path}/feed/{first:03}")
        if last == 700:
            feed.write_end_of_feed(feed.end_of_report_feed(spark), f"{tmp_path}/feed", "end")
        wanted = {"dropped": outputs.late_drop_output(dropped=True), "speeds": outputs.late_drop_output()}
        stream_jobs.run_feed_outputs(feed.read_report_feed(spark, f"{tmp_path}/feed"), wanted, str(tmp_path), f"{tmp_path}/checkpoint")
    found = spark.read.parquet(f"{tmp_path}/dropped").collect()
    assert sorted((r.seq, r.time_s, r.vid, r.clock_s) for r in found) == dropped
    speeds = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/speeds").drop("batch_id").collect())
    assert speeds == sorted(tuple(r) for r in late_drop.avg_speed_as_received(whole).collect()) != []


def test_reports_received_in_time_order_are_never_dropped(spark):
    rows = feed_rows(spark, [(30 * i, i % 5, 50, 52 + i % 5, i, 30 * i) for i in range(300)])
    assert late_drop.dropped_late_reports(rows).count() == 0


def test_a_zone_of_a_hundred_segments_is_covered_only_as_a_whole(spark):
    rows = [(i, vid, 50, i, i, i) for vid in (1, 2) for i in range(100) if vid == 1 or i != 70]
    found = {r.vid: (r.n_segments, r.covered) for r in zone.zone_sessions(feed_rows(spark, rows), 0, 99).collect()}
    assert found == {1: (100, True), 2: (99, False)}


def test_streams_keep_reports_that_arrive_behind_others(spark, tmp_path):
    """A landing delivered again after later ones still joins its session, and positions stay exact."""
    landings = [
        [(0, 1, 50, 52, 0, 0), (10, 2, 0, 60, 2**53, 0), (11, 2, 0, 60, 2**53 + 1, 0), (12, 2, 0, 60, None, 1)],
        [(9000, 3, 50, 52, 0, 900_000)],
        [(60, 1, 50, 53, 10, 5), (13, 2, 0, 60, 2**53, 6), (14, 2, 0, 60, 2**53 + 1, 7)],
    ]
    folder = f"{tmp_path}/feed"
    for i, rows in enumerate([*landings, None]):
        if rows:
            feed_rows(spark, rows).write.parquet(f"{folder}/{i}")
        else:
            feed.write_end_of_feed(feed.end_of_report_feed(spark), folder)
        wanted = {"sessions": outputs.zone_session_output(), "accidents": outputs.accident_output()}
        stream_jobs.run_feed_outputs(feed.read_report_feed(spark, folder), wanted, str(tmp_path), f"{tmp_path}/checkpoint")
    found = spark.read.parquet(f"{tmp_path}/sessions").collect()
    assert sorted((r.vid, r.time1, r.time2, r.n_reports) for r in found) == [(1, 0, 60, 2), (3, 9000, 9000, 1)]
    assert spark.read.parquet(f"{tmp_path}/accidents").count() == 0


def test_a_merge_with_another_number_of_buckets_is_refused(spark, tmp_path):
    files = spark.createDataFrame([(1, "a.csv", START)], "file_id long, file_name string, landed_at timestamp")
    lines = spark.createDataFrame([(1, 1, 1, "1,2,3,4,0,0,52,9")], "line_id long, file_id long, line_no int, line string")
    table, rejected = f"{tmp_path}/table", f"{tmp_path}/rejected"
    landing.merge_report_files(lines, files, table, rejected, n_buckets=4)
    with pytest.raises(ValueError, match="4 buckets"):
        landing.merge_report_files(lines, files, table, rejected, n_buckets=3)
    assert landing.merge_report_files(lines, files, table, rejected, n_buckets=4).count() == 1
