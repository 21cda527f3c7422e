"""Periodic runs against every stretch of every period.  The texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from roadwatch.llm import periodic_runs


def by_every_period(words: list) -> list[tuple[int, int, int]]:
    """Runs as (start, length, period): the maximal stretches of each period that no divisor explains."""
    runs = []
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            smaller = any(
                period % other == 0 and start <= at and at + length <= start + size for start, size, other in runs
            )
            if length >= max(12, 2 * period) and not smaller:
                runs.append((at, length, period))
            at = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def made_up_texts() -> list[str]:
    draw = random.Random(11)
    texts = ["", " \n", "one", "a " * 11, "a " * 12, "a " * 500, "a b " * 6, "ab ab cd " * 40 + "x " + "ab ab cd " * 40]
    for size in (1, 2, 2, 3, 5, 50):
        texts += [" ".join(str(draw.randrange(size)) for _ in range(draw.randrange(300))) for _ in range(25)]
    for _ in range(60):
        period = [str(draw.randrange(9)) for _ in range(draw.randrange(1, 90))]
        around = [str(draw.randrange(9)) for _ in range(40)]
        stretch = (period * 5)[: draw.randrange(len(period), 4 * len(period) + 1)]
        texts.append(" ".join(around + stretch + around[:20] + stretch))
    nested = "a b a b a b a b a b a b c"
    return texts + [" ".join([nested] * 7 + ["d"] + [nested] * 7 + ["d"] + [nested] * 3)]


def test_runs_are_those_of_every_period():
    texts = made_up_texts()
    found, collapsed = periodic_runs.search_texts([text.encode() for text in texts])
    for text, runs, short in zip(texts, found, collapsed, strict=True):
        words = text.split()
        assert runs == by_every_period(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert short.decode() == " ".join(word for i, word in enumerate(words) if i not in dropped)


def test_transforms_multiply_polynomials():
    draw = np.random.default_rng(2)
    left, right = (draw.integers(0, periodic_runs.PRIME, (3, 16), dtype=np.uint64) for _ in range(2))
    assert np.array_equal(periodic_runs.transform_back(periodic_runs.transform(left)), left)
    product = periodic_runs.transform_back(periodic_runs.transform(left) * periodic_runs.transform(right) % periodic_runs.PRIME)
    for row in range(3):
        expected = [
            sum(int(left[row, i]) * int(right[row, (k - i) % 16]) for i in range(16)) % int(periodic_runs.PRIME)
            for k in range(16)
        ]
        assert product[row].tolist() == expected


def test_digests_describe_the_runs(spark, docs):
    rows = [(1, None), (2, ""), (2, "x y " * 9), (None, "a"), (3, "long " * 30_000), (4, "p q r\n" * 5 + "é x " * 12)]
    found = {(row["doc_id"], row["n_runs"], row["start"]): row for row in periodic_runs.run_digests(docs(*rows)).collect()}
    assert len(found) == len(rows)
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(found[1, 0, None])[3:] == (None, None, None, nothing, nothing)
    assert tuple(found[3, 1, 0])[3:6] == (30_000, 1, 30_000_000)
    assert found[3, 1, 0]["collapsed_sha256"] == hashlib.sha256(b"long").hexdigest()
    assert found[4, 2, 0]["runs_sha256"] == hashlib.sha256(b"0,15,3\n15,12,1\n").hexdigest()
    assert periodic_runs.run_digests(docs(*rows).limit(0)).count() == 0
