"""Random reports against a plain-Python statement of the rules.

Tiny chunk widths make nearly every key cross many chunk edges, so the
stitching of chunks is exercised; the input order and partition count are
shuffled too.  The reports are generated, not real.
"""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from roadwatch.plans import accidents, feed_quality, runs, zone
from roadwatch.schema import FEED_SCHEMA

BASE = datetime(2026, 11, 2, tzinfo=timezone.utc)

report = st.tuples(
    st.integers(0, 400),                 # time_s
    st.sampled_from([0, 1, 2]),          # vid
    st.sampled_from([0, 0, 0, 5, 61, 70, None]),  # speed
    st.sampled_from([0, 1]),             # xway
    st.sampled_from([0, 1]),             # dir
    st.sampled_from([51, 52, 53, 54, 55, 56, 57, None]),  # seg
    st.sampled_from([100, 100, 100, 250, None]),  # pos
    st.integers(0, 30),                  # arrival delay
)


def to_rows(data):
    rows = []
    for seq, (t, vid, speed, xway, dir_, seg, pos, delay) in enumerate(data):
        rows.append((seq, t, vid, speed, xway, 1, dir_, seg, pos, BASE + timedelta(seconds=t + delay)))
    # Exact redeliveries: same row again.
    rows += rows[: len(rows) // 5]
    return rows


def frame(spark, rows, seed):
    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    return spark.createDataFrame(shuffled, FEED_SCHEMA).repartition(1 + seed % 5)


def by_key(rows, key, order):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    for k in groups:
        groups[k].sort(key=order)
    return groups


def model_accidents(rows, strict):
    out = []
    keyed = by_key(rows, lambda r: (r[2], r[6]), lambda r: (r[1], r[0]))
    for (vid, dir_), rs in keyed.items():
        seqs = rs if strict else [r for r in rs if r[3] == 0]
        for i in range(3, len(seqs)):
            frame_ = seqs[i - 3: i + 1]
            vals = [r[8] if r[3] == 0 else None for r in frame_]
            if vals[-1] is not None and all(v == vals[-1] for v in vals):
                r = seqs[i]
                out.append((seqs[i - 3][1], r[1], vid, r[4], r[7], dir_, r[8]))
    return sorted(out)


def model_zone_runs(rows):
    out = []
    keyed = by_key([r for r in rows if r[3] is not None], lambda r: (r[2], r[6]), lambda r: (r[1], r[0]))
    for (vid, dir_), rs in keyed.items():
        run = []
        for r in rs:
            if r[7] is not None and 52 <= r[7] <= 56:
                run.append(r)
            else:
                if run:
                    total = sum(x[3] for x in run)
                    mean = abs(total) // len(run) * (1 if total >= 0 else -1)
                    out.append((run[0][1], r[1], vid, r[4], dir_, len(run), total, mean))
                run = []
    return sorted(out)


def model_zone_sessions(rows):
    out = []
    zone_rows = [r for r in rows if r[7] is not None and 52 <= r[7] <= 56 and r[8] is not None]
    keyed = by_key(zone_rows, lambda r: (r[2], r[4], r[6]), lambda r: r[1])
    for (vid, xway, dir_), rs in keyed.items():
        sess = [rs[0]]
        for r in rs[1:]:
            if r[1] - sess[-1][1] > 180:
                out.append(summary(sess, vid, xway, dir_))
                sess = []
            sess.append(r)
        out.append(summary(sess, vid, xway, dir_))
    return sorted(out)


def summary(sess, vid, xway, dir_):
    segs = {r[7] for r in sess}
    return (
        min(r[1] for r in sess), max(r[1] for r in sess), vid, xway, dir_, len(sess), len(segs),
        min(r[8] for r in sess), max(r[8] for r in sess), len(segs) == 5,
    )


def model_late(rows):
    out = []
    keyed = by_key(rows, lambda r: (r[2], r[6]), lambda r: (r[9], r[0]))
    for (vid, dir_), rs in keyed.items():
        for i, r in enumerate(rs):
            earlier = [x[1] for x in rs[:i] if (x[9], x[0]) < (r[9], r[0])]
            if earlier and r[1] < max(earlier):
                out.append((r[0], vid, dir_, r[1], max(earlier), max(earlier) - r[1]))
    return sorted(out)


def collect(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=12, deadline=None)
@given(st.lists(report, min_size=1, max_size=60), st.integers(0, 1000), st.sampled_from([1, 7, 45]))
def test_operators_match_the_model(spark, data, seed, width):
    rows = to_rows(data)
    df = frame(spark, rows, seed)
    assert collect(accidents.accidents(df, chunk_width_s=width)) == model_accidents(rows, False)
    assert collect(accidents.accidents(df, strict=True, chunk_width_s=width)) == model_accidents(rows, True)
    assert collect(runs.zone_runs(df, chunk_width_s=width)) == model_zone_runs(rows)
    assert collect(zone.zone_sessions(df, chunk_width_s=width)) == model_zone_sessions(rows)
    late = feed_quality.late_reports(df, chunk_width_s=width).select(
        "seq", "vid", "dir", "time_s", "lead_time_s", "lateness_s"
    )
    assert collect(late) == model_late(rows)
    episodes = collect(accidents.accident_episodes(df, chunk_width_s=width))
    assert sum(e[7] - 3 for e in episodes) == len(model_accidents(rows, False))
