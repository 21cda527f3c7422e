"""Golden cases: small hand-built reports with the rows each report must give.

The vehicles below are made up for the tests; each one pins a threshold or an
edge of the report rules (see the comment on each).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadwatch.plans import accidents, runs, speed, zone
from roadwatch.schema import FEED_SCHEMA

# time_s, vid, speed, xway, lane, dir, seg, pos
GOLDEN = """
0,1,89,0,1,0,10,16000
30,1,90,0,1,0,10,17200
60,1,91,0,1,0,11,18400
90,1,91,0,1,0,12,19600
0,10,70,0,1,0,52,83200
30,10,70,0,1,0,52,84200
60,10,70,0,1,0,53,85200
90,10,70,0,1,0,54,86500
120,10,70,0,1,0,55,88100
150,10,70,0,1,0,56,89700
180,10,71,0,1,0,56,90700
210,10,20,0,1,0,57,91300
0,11,40,1,1,1,56,90000
90,11,40,1,1,1,55,88400
180,11,40,1,1,1,54,86800
270,11,40,1,1,1,53,85200
360,11,40,1,1,1,52,83600
390,11,40,1,1,1,51,83100
0,12,80,0,1,0,52,83300
30,12,80,0,1,0,53,84900
60,12,80,0,1,0,53,86000
90,12,80,0,1,0,55,88100
120,12,80,0,1,0,56,89700
150,12,80,0,1,0,57,91300
0,13,60,0,1,0,52,83300
30,13,60,0,1,0,53,84900
210,13,60,0,1,0,54,86500
240,13,60,0,1,0,55,88100
270,13,64,0,1,0,56,89700
300,13,60,0,1,0,57,91300
0,14,80,0,1,0,52,83300
30,14,80,0,1,0,53,84900
211,14,80,0,1,0,54,86500
241,14,80,0,1,0,55,88100
271,14,80,0,1,0,56,89700
0,20,0,0,1,0,5,8000
30,20,0,0,1,0,5,8000
60,20,0,0,1,0,5,8000
0,21,0,0,1,0,5,8100
30,21,0,0,1,0,5,8100
60,21,0,0,1,0,5,8100
90,21,0,0,1,0,5,8100
120,21,0,0,1,0,5,8100
0,22,0,0,1,0,5,8200
30,22,0,0,1,0,5,8201
60,22,0,0,1,0,5,8200
90,22,0,0,1,0,5,8200
0,23,0,0,1,1,5,8300
30,23,0,0,1,1,5,8300
60,23,15,0,1,1,5,8250
9000,23,0,2,1,1,5,8300
9030,23,0,2,1,1,5,8300
"""
# Vehicle 1: 89 and 90 are not fined, 91 is, each time.
# Vehicle 10: a full pass with two reports in each end segment; the widest span counts.
# Vehicle 11: a slow pass in the other direction (average speed, not a fine).
# Vehicle 12: skips segment 54 (no covering pass) but is a run of six reports.
# Vehicle 13: a 180 s gap stays one session; run mean 60.8 truncates to 60.
# Vehicle 14: a 181 s gap splits the session; never leaves the zone.
# Vehicles 20-23: three stopped reports; five (two rows); one moved metre; a
# stop interrupted by a moving report and a highway change.


def rows_of(text: str):
    out = []
    for i, line in enumerate(l for l in text.strip().splitlines() if l.strip()):
        v = [int(x) for x in line.split(",")]
        out.append((i, *v, None))
    return out


@pytest.fixture(scope="module")
def golden(spark):
    from datetime import datetime, timedelta, timezone

    base = datetime(2026, 11, 2, tzinfo=timezone.utc)
    rows = [(*r[:-1], base + timedelta(seconds=r[1] + 2)) for r in rows_of(GOLDEN)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def collect(df):
    return sorted(tuple(r) for r in df.collect())


def test_speed_fines(golden):
    assert collect(speed.speed_fines(golden)) == [(60, 1, 0, 11, 0, 91), (90, 1, 0, 12, 0, 91)]


def test_avg_speed(golden):
    got = collect(zone.avg_speed(golden))
    assert [g[:5] for g in got] == [(0, 180, 10, 0, 0), (0, 270, 13, 0, 0), (0, 360, 11, 1, 1)]
    assert got[0][5] == pytest.approx(93.20583333333333, rel=1e-15)
    assert got[1][5] == pytest.approx(53.02376296296296, rel=1e-15)
    assert got[2][5] == pytest.approx(39.76782222222223, rel=1e-15)


def test_avg_speed_fines(golden):
    got = collect(zone.avg_speed_fines(golden))
    assert [g[:5] for g in got] == [(0, 180, 10, 0, 0)]


def test_zone_sessions_gap_edges(golden):
    s = collect(zone.zone_sessions(golden).where(F.col("vid").isin(13, 14)).select("vid", "time1", "time2"))
    # 180 s stays in the session (vehicle 13); 181 s splits it (vehicle 14).
    assert s == [(13, 0, 270), (14, 0, 30), (14, 211, 271)]


def test_accidents(golden):
    assert collect(accidents.accidents(golden)) == [
        (0, 90, 21, 0, 5, 0, 8100),
        (0, 9030, 23, 2, 5, 1, 8300),
        (30, 120, 21, 0, 5, 0, 8100),
    ]


def test_accidents_strict(golden):
    assert collect(accidents.accidents_strict(golden)) == [
        (0, 90, 21, 0, 5, 0, 8100),
        (30, 120, 21, 0, 5, 0, 8100),
    ]


def test_accident_episodes(golden):
    assert collect(accidents.accident_episodes(golden)) == [
        (0, 120, 21, 0, 5, 0, 8100, 5),
        (0, 9030, 23, 2, 5, 1, 8300, 4),
    ]


def test_zone_run_fines(golden):
    assert collect(runs.zone_run_fines(golden)) == [(0, 150, 12, 0, 0, 80), (0, 210, 10, 0, 0, 70)]


@pytest.mark.parametrize("width", [1, 30, 61, 3600, 10**7])
def test_chunk_width_does_not_change_results(golden, width):
    """Chunking only spreads work: any width gives the same rows."""
    assert collect(accidents.accidents(golden, chunk_width_s=width)) == collect(accidents.accidents(golden))
    assert collect(accidents.accident_episodes(golden, chunk_width_s=width)) == collect(
        accidents.accident_episodes(golden)
    )
    assert collect(zone.zone_sessions(golden, chunk_width_s=width)) == collect(zone.zone_sessions(golden))
    assert collect(runs.zone_runs(golden, chunk_width_s=width)) == collect(runs.zone_runs(golden))


def test_departures_from_overflow_and_zero_duration(spark, golden):
    """Large times do not overflow; a zero-duration pass has a null speed."""
    shifted = golden.withColumn(
        "time_s", F.when(F.col("vid") == 10, F.col("time_s") + 2147400).otherwise(F.col("time_s"))
    )
    got = collect(zone.avg_speed(shifted).where(F.col("vid") == 10))
    assert [g[:2] for g in got] == [(2147400, 2147580)]
    assert got[0][5] == pytest.approx(93.20583333333333, rel=1e-15)

    frozen = golden.withColumn("time_s", F.when(F.col("vid") == 10, F.lit(0)).otherwise(F.col("time_s")))
    assert collect(zone.avg_speed(frozen).where(F.col("vid") == 10)) == [(0, 0, 10, 0, 0, None)]
    assert collect(zone.avg_speed_fines(frozen).where(F.col("vid") == 10)) == []
