"""Stretches of text that repeat themselves periodically, found by convolution.

A run is a stretch of words with smallest period q, at least twice as long as
q, that no neighbouring word extends.  For every power of two a text is cut into
blocks of so many words.  A run with a period of a matching size holds a whole
block that occurs again one period later, so it is enough to find where each
block occurs once more in the window behind it.  The sum of the squared
differences between block and window is zero exactly there.  Those sums come
from a convolution in whole numbers modulo a prime (a number theoretic
transform), for many blocks at once.  A zero gives a distance, and from there
the stretch is extended word by word; this also confirms it.

A block is left out where one of its words does not come again within the
window, or where it lies so deep in a run found before that only multiples of
that run's period can show.  Neither loses a run.

Rules for odd rows: a null or empty text has no words and no runs, and its
collapsed text is empty.  Rows without an id, or with the same one, each give a
row of their own.  An empty table gives no rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.text import documents

LEAST_WORDS = 12

# A prime of the form k * 2**27 + 1 and a generator of its units: transforms of
# up to 2**27 numbers, whose products fit 64 bits.
PRIME = np.uint64(2013265921)
GENERATOR = 31

# Texts are searched together up to this many bytes, blocks up to this many numbers.
BYTES_AT_ONCE = 1 << 20
NUMBERS_AT_ONCE = 1 << 20

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
RUNS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("runs", T.ArrayType(RUN)),
        T.StructField("collapsed", T.StringType()),
    ]
)


@lru_cache(maxsize=64)
def roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the ``size``-th roots of unity modulo the prime."""
    prime = int(PRIME)
    root = pow(GENERATOR, (prime - 1) // size, prime)
    root = pow(root, prime - 2, prime) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), prime)) % PRIME])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number theoretic transform of each row, its values in bit-reversed order."""
    count, size = rows.shape
    span = size
    while span > 1:
        halves = rows.reshape(count, -1, 2, span // 2)
        low, high = halves[:, :, 0], halves[:, :, 1]
        rows = np.stack([(low + high) % PRIME, (low + PRIME - high) * roots(span, False) % PRIME], axis=2)
        span //= 2
    return rows.reshape(count, size)


def transform_back(rows: np.ndarray) -> np.ndarray:
    """Undo :func:`transform`."""
    count, size = rows.shape
    span = 2
    while span <= size:
        halves = rows.reshape(count, -1, 2, span // 2)
        low, high = halves[:, :, 0], halves[:, :, 1] * roots(span, True) % PRIME
        rows = np.stack([(low + high) % PRIME, (low + PRIME - high) % PRIME], axis=2)
        span *= 2
    return rows.reshape(count, size) * np.uint64(pow(size, int(PRIME) - 2, int(PRIME))) % PRIME


def zero_distances(codes: np.ndarray, starts: np.ndarray, block: int, nearest: int, farthest: int):
    """Blocks and distances at which the squared differences to the words behind sum to zero."""
    width = 4 * block
    found_at, found_distance = [], []
    for first in range(0, len(starts), max(1, NUMBERS_AT_ONCE // width)):
        at = starts[first : first + max(1, NUMBERS_AT_ONCE // width)]
        # Behind the last word stand words that equal no other.
        behind = np.minimum(at[:, None] + (nearest + np.arange(width)), len(codes) - 1)
        window = codes[behind]
        own = codes[at[:, None] + np.arange(block)]
        turned = np.zeros((len(at), width), np.uint64)
        turned[:, :block] = own[:, ::-1]
        products = transform_back(transform(turned) * transform(window) % PRIME)[:, block - 1 :]
        squares = np.zeros((len(at), width + 1), np.uint64)
        np.cumsum(window * window % PRIME, axis=1, out=squares[:, 1:])
        lags = farthest - nearest + 1
        both = squares[:, block : block + lags] - squares[:, :lags] + (own * own % PRIME).sum(axis=1)[:, None]
        rows, lag = np.nonzero(both % PRIME == products[:, :lags] * np.uint64(2) % PRIME)
        found_at.append(at[rows])
        found_distance.append(lag + nearest)
    return np.concatenate(found_at), np.concatenate(found_distance)


def equal_until(left: np.ndarray, right: np.ndarray) -> int:
    """How many first values two arrays share."""
    size, step = min(len(left), len(right)), 64
    at = 0
    while at < size:
        same = left[at : min(at + step, size)] == right[at : min(at + step, size)]
        if not same.all():
            return at + int(same.argmin())
        at, step = at + step, 2 * step
    return size


def next_occurrence(codes: np.ndarray) -> np.ndarray:
    """For each word the distance to the same word's next occurrence."""
    order = np.argsort(codes, kind="stable")
    again = codes[order[1:]] == codes[order[:-1]]
    distance = np.full(len(codes), len(codes), np.int64)
    distance[order[:-1][again]] = np.diff(order)[again]
    return distance


def find_runs(codes: np.ndarray, longest: int, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs of at least ``least`` words as (start, end, period).

    ``codes`` ends with a value that occurs nowhere else, and no run is longer
    than ``longest``.
    """
    runs: list[tuple[int, int, int]] = []
    again = next_occurrence(codes)
    block = 2
    while (nearest := 1 if block == 2 else 2 * block - 1) <= longest // 2:
        farthest = max(6, 4 * block - 2)
        whole = len(codes) // block
        open_blocks = (again[: whole * block] <= farthest).reshape(whole, block).all(axis=1)
        for start, end, period in runs:
            if period <= block:
                open_blocks[-(-start // block) : max(0, (end - farthest - block) // block + 1)] = False
        starts = np.flatnonzero(open_blocks) * block
        if len(starts):
            extend_seeds(codes, *zero_distances(codes, starts, block, nearest, farthest), block, least, runs)
        block *= 2
    return runs


def extend_seeds(codes, at, distance, block, least, runs) -> None:
    """Extend every seed as far as its period lasts and add the runs among the stretches.

    Short periods go first.  A seed within a run whose period divides its
    distance shows that run again, and one within an extended stretch of its own
    distance the same stretch; both are passed over.
    """
    order = np.argsort(at, kind="stable")
    at, distance = at[order], distance[order]
    waiting = np.ones(len(at), bool)

    def pass_over(start: int, end: int, period: int) -> None:
        first, last = np.searchsorted(at, (start, end))
        inside = (distance[first:last] % period == 0) & (at[first:last] + distance[first:last] + block <= end)
        waiting[first:last] &= ~inside

    for run in runs:
        pass_over(*run)
    for seed in np.argsort(distance, kind="stable").tolist():
        if not waiting[seed]:
            continue
        begin, period = int(at[seed]), int(distance[seed])
        ahead = equal_until(codes[begin:], codes[begin + period :])
        if ahead < block:
            continue
        back = equal_until(codes[:begin][::-1], codes[period : begin + period][::-1])
        start, end = begin - back, begin + ahead + period
        if end - start >= max(least, 2 * period):
            runs.append((start, end, period))
            pass_over(start, end, period)
        else:
            first, last = np.searchsorted(at, (start, begin + ahead))
            waiting[first:last] &= distance[first:last] != period


def search_texts(texts: list[bytes]) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """The runs (start, length, period) and the collapsed form of each text."""
    split = [text.split() for text in texts]
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    firsts = np.cumsum([0] + [len(found) + 1 for found in split])
    codes = np.empty(firsts[-1], np.uint64)
    for found, first in zip(split, firsts.tolist(), strict=False):
        codes[first : first + len(found)] = np.fromiter(map(numbers.__getitem__, found), np.uint64, len(found))
    # A word of its own ends each text, so that no run reaches into the next.
    codes[firsts[1:] - 1] = len(numbers) + np.arange(len(texts), dtype=np.uint64)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    found_runs = find_runs(codes, max(map(len, split)))
    for text, (start, end, period) in zip(
        np.searchsorted(firsts, [run[0] for run in found_runs], "right") - 1, found_runs, strict=True
    ):
        runs[text].append((start - int(firsts[text]), end - start, period))
    collapsed = []
    for found, of_text in zip(split, runs, strict=True):
        if of_text:
            of_text.sort(key=lambda run: (run[0], run[2]))
            kept = np.ones(len(found), bool)
            for start, length, period in of_text:
                kept[start + period : start + length] = False
            found = [found[place] for place in np.flatnonzero(kept).tolist()]
        collapsed.append(b" ".join(found))
    return runs, collapsed


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs, by start and period, and its text with each run cut to one period.

    Words are what ASCII white space parts; ``start`` counts them from 0.
    Returns doc_id, runs and collapsed, whose words are joined by one space.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(RUNS_SCHEMA)

        def answer(ids: list, texts: list[bytes]) -> pa.RecordBatch:
            runs, collapsed = search_texts(texts)
            named = [[dict(zip(RUN.names, run, strict=True)) for run in of_text] for of_text in runs]
            columns = [pa.array(ids, pa.int64()), pa.array(named, schema.field("runs").type), pa.array(collapsed, pa.binary()).view(pa.string())]
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids.append(doc_id)
                texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
                size += len(texts[-1])
                if size >= BYTES_AT_ONCE:
                    yield answer(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield answer(ids, texts)

    return documents(docs).mapInArrow(search, RUNS_SCHEMA)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and checksums of all runs and the collapsed text.

    Of runs with the greatest length the first by start, then period, is shown,
    with 1000 times its length over its period; a text without runs has nulls there.
    """
    longest = F.array_max(
        F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period")))
    )
    line = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.concat(F.array_join(line, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return (
        periodic_runs(docs)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("longest.start")).alias("start"),
            F.col("longest.length").alias("length"),
            (-F.col("longest.period")).alias("period"),
            F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
            F.sha2(listed, 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
