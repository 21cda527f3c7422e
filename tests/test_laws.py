"""Laws that tie the reports together, checked on sf0.01."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from roadwatch.plans import accidents, feed_quality, speed, zone
from roadwatch.sources import tables


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_fines_are_a_subset_of_passes(spark, sf001):
    reports = tables.position_reports(spark, sf001)
    passes = bag(zone.avg_speed(reports))
    fines = bag(zone.avg_speed_fines(reports))
    assert fines and not (fines - passes)


def test_strict_accidents_are_a_sub_multiset(spark, sf001):
    reports = tables.position_reports(spark, sf001)
    assert not (bag(accidents.accidents_strict(reports)) - bag(accidents.accidents(reports)))


def test_each_episode_matches_its_accident_rows(spark, sf001):
    reports = tables.position_reports(spark, sf001)
    episodes = accidents.accident_episodes(reports).collect()
    rows = accidents.accidents(reports).collect()
    assert sum(e["n_reports"] - 3 for e in episodes) == len(rows)
    for r in rows:
        owners = [
            e for e in episodes
            if (e["vid"], e["dir"], e["pos"]) == (r["vid"], r["dir"], r["pos"])
            and e["time1"] <= r["time1"] and r["time2"] <= e["time2"]
        ]
        assert len(owners) >= 1


def test_dedup_is_idempotent_and_complete(spark, sf001):
    reports = tables.position_reports(spark, sf001)
    once = feed_quality.dedup_reports(reports)
    twice = feed_quality.dedup_reports(once)
    assert bag(once) == bag(twice)
    fields = ["time_s", "vid", "speed", "xway", "lane", "dir", "seg", "pos"]
    assert once.select(*fields).distinct().count() == once.count()
    assert once.count() == reports.select(*fields).distinct().count()


def test_copies_add_up_to_the_fines(spark, sf001):
    reports = tables.position_reports(spark, sf001)
    total = speed.speed_fines_distinct(reports).agg(F.sum("n_copies")).first()[0]
    assert total == speed.speed_fines(reports).count()
