"""Hard negatives against all pairs of plain integers.  The vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from roadwatch.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score double, part string"


def table(spark, rows):
    return spark.createDataFrame([(*row, 0.5, "x") for row in rows], SCHEMA).repartition(3)


def by_all_pairs(rows, every=50):
    usable = {}
    for vec_id, vector, label in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[vec_id] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
    result = set()
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(vector, other, strict=True)), vec_id, other_label)
            for vec_id, (other_label, other) in usable.items()
            if vec_id != anchor and len(other) == len(vector)
        )
        for score, positive, _ in [row for row in scored if row[2] == label][:5]:
            allowed = [row for row in scored if row[2] != label and 50 * -score <= 100 * -row[0] <= 95 * -score]
            for rank, (low, negative, _) in enumerate(allowed[:3], 1):
                result.add((anchor, positive, rank, negative, -score, -low))
    return result


def made_up(count, size, seed):
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(size)] for _ in range(4)]
    return [
        (i, [c * 0.2 + draw.gauss(0, 0.2) for c in draw.choice(centres)], draw.randrange(4)) for i in range(count)
    ]


@pytest.mark.parametrize("group_rows", [40, 10_000])
def test_all_groups_together_give_what_all_pairs_give(spark, group_rows):
    rows = made_up(600, 8, 3)
    rows += [(1000 + i, rows[50][1], i % 2) for i in range(60)]
    found = hard_negatives.hard_negatives(table(spark, rows), group_rows=group_rows).collect()
    expected = by_all_pairs(rows)
    assert len(found) == len(expected) > 100
    assert {tuple(row) for row in found} == expected


def test_odd_rows_take_no_part(spark):
    rows = made_up(120, 4, 5)
    odd = [
        (None, [0.1] * 4, 1), (200, None, 1), (250, [0.1, None, 0.1, 0.1], 1), (300, [math.nan] * 4, 1),
        (350, [math.inf] * 4, 1), (400, [0.1] * 4, None), (450, [], 2), (500, [0.3, 0.2], 1), (501, [0.3, 0.1], 1),
    ]
    found = hard_negatives.hard_negatives(table(spark, rows + rows[:60] + odd), group_rows=50).collect()
    assert sorted(map(tuple, found)) == sorted(by_all_pairs(rows + odd))
    assert hard_negatives.hard_negatives(table(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("largest", [3, 200, 40_000, hard_negatives.LARGEST - 1])
def test_packed_products_are_exact(largest):
    draw = np.random.default_rng(largest)
    vectors, anchors = (draw.integers(-largest, largest, (count, 64), endpoint=True) for count in (101, 7))
    assert np.array_equal(hard_negatives.PackedCandidates(vectors).scores(anchors), anchors @ vectors.T)
