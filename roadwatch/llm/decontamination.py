"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes four words at fixed places of a short window, in a row or with a gap
before the last.  Wherever at least four words in five agree over nine words or
more, one of the two seeds matches.  Seeds of the benchmark and of the documents
are joined; around every hit the two texts are laid side by side, and the longest
stretch on which at least four words in five agree decides.

The benchmark is taken in blocks of bounded size, each against all documents,
so neither side has to be small.

Rules for odd rows: null and empty texts match nothing; a null ``item_id`` or
``doc_id`` is reported as it is; equal items are each reported.  Items shorter
than nine words must match in full, and items of under five words are too common
to prove anything.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.text import WordHashes, documents, map_batches, mix, read_table, words

# Places of a window that a seed reads.
SEEDS = ((0, 1, 2, 3), (0, 1, 2, 4))
# Shorter items must match in full.
TOLERANT_ITEM = 9
SHORTEST_ITEM = 5
MIN_WORDS = 13
# Equal words that make up for a different one: at least four in five agree.
EQUAL_PER_DIFFERENT = 4
# Characters of benchmark text that one pass over the documents takes.
BLOCK_CHARS = 16_000_000
TABLE_BITS = 22

OVERLAP_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("first_word", T.IntegerType()),
        T.StructField("n_words", T.IntegerType()),
        T.StructField("n_equal", T.IntegerType()),
        T.StructField("item_share", T.DoubleType()),
    ]
)


def seed_hashes(hashes: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """One hash for every window, of the words at these places."""
    count = len(hashes) - places[-1]
    if count <= 0:
        return hashes[:0]
    total = np.full(count, len(places), np.uint64)
    for place in places:
        # An odd factor for each place keeps the order of the words.
        total += hashes[place : place + count] * np.uint64(0x9E3779B97F4A7C15 * (2 * place + 1) % 2**64)
    return mix(total)


class SeedIndex:
    """Seeds of one block of benchmark items, with the items' word hashes."""

    def __init__(self, items: list[tuple[int | None, str]]):
        known = WordHashes()
        self.items = [(item_id, known.of(words(text))) for item_id, text in items]
        self.places: dict[tuple[int, ...], dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for number, (_, hashes) in enumerate(self.items):
            if len(hashes) < SHORTEST_ITEM:
                continue
            used = SEEDS if len(hashes) >= TOLERANT_ITEM else (tuple(range(len(hashes))),)
            for places in used:
                for at, seed in enumerate(seed_hashes(hashes, places).tolist()):
                    self.places[places][seed].append((number, at))
        self.places = {places: dict(seeds) for places, seeds in self.places.items()}
        self.tables = {}
        for places, seeds in self.places.items():
            table = np.zeros(1 << TABLE_BITS, bool)
            table[np.fromiter(seeds, np.uint64, len(seeds)) >> np.uint64(64 - TABLE_BITS)] = True
            self.tables[places] = table

    def overlaps(self, hashes: np.ndarray) -> list[tuple]:
        """The longest overlap of a document with each item that it shares a passage with."""
        lines = set()
        for places, table in self.tables.items():
            found = seed_hashes(hashes, places)
            near = np.flatnonzero(table[found >> np.uint64(64 - TABLE_BITS)])
            seeds = self.places[places]
            for at, seed in zip(near.tolist(), found[near].tolist(), strict=True):
                lines.update((number, at - start) for number, start in seeds.get(seed, ()))
        best: dict[int, tuple] = {}
        for number, shift in sorted(lines):
            item_id, item = self.items[number]
            low, high = max(0, -shift), min(len(item), len(hashes) - shift)
            start, end, equal = agreeing_stretch(item[low:high] == hashes[low + shift : high + shift])
            if end - start >= min(MIN_WORDS, len(item)) and equal > best.get(number, (0,) * 5)[4]:
                best[number] = (item_id, low + shift + start, end - start, equal / len(item), equal)
        return [(item_id, first, length, equal, share) for item_id, first, length, share, equal in best.values()]


def agreeing_stretch(equal: np.ndarray) -> tuple[int, int, int]:
    """Start, end and equal words of the longest stretch that agrees in enough of its words.

    The stretch starts and ends with an equal word, unless all of the words given
    agree well enough.
    """
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -EQUAL_PER_DIFFERENT))])
    if total[-1] >= 0:
        return 0, len(equal), int(equal.sum())
    ends = np.flatnonzero(equal) + 1
    if not len(ends):
        return 0, 0, 0
    # For every end the first start from which the sum does not fall.
    lowest = np.minimum.accumulate(np.where(equal, total[:-1], len(equal)))
    starts = np.searchsorted(-lowest, -total[ends])
    longest = int(np.argmax(ends - starts))
    start, end = int(starts[longest]), int(ends[longest])
    return start, end, int(equal[start:end].sum())


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every pair of a document and a benchmark item that share a passage."""
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    n_blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    found = None
    for number in range(n_blocks):
        rows = [(row.item_id, row.text) for row in items.where(block == number).collect()]
        index = spark.sparkContext.broadcast(rows)
        part = map_batches(documents(docs).where("text is not null"), scanner(index), OVERLAP_SCHEMA)
        found = part if found is None else found.unionByName(part)
    return found


def scanner(items):
    """A function that looks a batch of documents up in the broadcast items."""
    state = {}

    def scan(batch: pa.RecordBatch):
        if not state:
            state.update(index=SeedIndex(items.value), known=WordHashes())
        index, known, rows = state["index"], state["known"], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            rows += [(doc_id, *one) for one in index.overlaps(known.of(words(text.as_py())))]
        columns = list(zip(*rows, strict=True)) or [[] for _ in OVERLAP_SCHEMA]
        return {field.name: list(column) for field, column in zip(OVERLAP_SCHEMA, columns, strict=True)}

    return scan


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder that hold passages of its benchmark, with the items."""
    return benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
