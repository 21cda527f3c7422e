"""Language-model scores by logistic mixing of hashed-context bit predictors.

A text is a sequence of words and an end.  The common words have a binary code,
short for the most common ones, and all other words share one code word and are
then spelled byte by byte.  Both are sequences of binary decisions, and each
decision is predicted from several contexts:

* For the code of a word these are no context at all, the last word, and the
  last two words.
* For the spelling they are the last two to six bytes of the word.

A context and a place in the code are hashed to a slot of a table.  It counts
how often the decision there was a one, and this gives a predictor's log odds.
Weights chosen by a gate (which contexts are known) mix the predictors, and a
map corrects the mixture where it was over- or under-confident.

All tables have a fixed size and are plain sums over all training text, so every
task has them whole, a very common word is no burden to any of them, and how the
documents are dealt out changes no score.  A training document never draws on
its own occurrence of a coded word.

Beside it stands the score of single words by their smoothed frequency.

Rules for odd rows: a null or blank text has only its end.  Repeated and null
ids keep their rows; a null id counts as training text.  Without training text
every decision is even.  An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.text import WordHashes, as_arrow, documents, ended_words, map_batches, mix, read_table, staged

# Bytes from common to rare; all others follow in their own order.  The space ends a word.
COMMON_BYTES = b" etaoinshrdlucmfwypvbgkjqxz.,"
# Bytes that each context of a spelled word looks back.
CONTEXT_BYTES = (2, 3, 4, 6)
CONTEXTS = len(CONTEXT_BYTES)
# Slots for the contexts of each kind; contexts that share a slot share its counts.
SLOT_BITS = 19
# Tasks that learn the spelling; fixed, as each learns from its own share of the words.
SPELLING_TASKS = 16
# At most this many words have a code of their own.
CODED_WORDS = 1 << 17
# Slots for each context of earlier words, and the slots whose counts travel together.
WORD_SLOT_BITS = 22
PACKED_SLOTS = 1 << 12
# Log odds are told apart in this many steps; step zero is a context never seen.
LEVEL_BITS = 5
# Decisions that weigh as much as the mixture where the map corrects it.
MIXTURE_WEIGHT = 30
MAP_STEPS = 24
CHUNK_WORDS = 5_000
# Documents whose words are looked up at once, and words whose decisions are laid out at once.
SLICE_DOCS = 1000
SLICE_WORDS = 1 << 14
# Words that a task counts at least, on average, as each hands on a whole table.
TASK_WORDS = 1 << 22
# Words without a code that one task brings together, at most on average, and the least number of such tasks.
GROUP_WORDS = 1 << 20
LEAST_PARTS = 8
BATCH_DECISIONS = 4096

COUNT_SCHEMA = T.StructType([T.StructField("word", T.BinaryType()), T.StructField("n", T.LongType())])
COUNTED_SCHEMA = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("counts", T.BinaryType())])
CELL_SCHEMA = T.StructType([T.StructField("cell", T.IntegerType()), T.StructField("n", T.LongType())])
NUMBERS = [T.StructField(name, T.LongType()) for name in ("row_id", "doc_id", "n_bytes", "n_tokens", "n_known")]
SUMS = [T.StructField(name, T.DoubleType()) for name in ("known_log", "score")]
# Many words with how often each stands in the training text, or with the row of the document that holds it.
PACKED = [T.StructField("part", T.LongType()), *(T.StructField(name, T.BinaryType()) for name in ("words", "times", "rows"))]
# Rows of documents, and rows of packed words without a code.
SCORED_SCHEMA = T.StructType([*NUMBERS, *SUMS, *PACKED])
SPELLED_SCHEMA = T.StructType([NUMBERS[0], NUMBERS[-1], *SUMS])


@lru_cache(maxsize=1)
def byte_paths() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every byte the decisions (nodes and outcomes) that spell it, and their number.

    A Huffman code over weights that fall with the rank of a byte.
    """
    order = list(COMMON_BYTES) + [byte for byte in range(256) if byte not in COMMON_BYTES]
    heap = [(1 / (rank + 2) ** 1.5, byte, (byte,)) for rank, byte in enumerate(order)]
    heapq.heapify(heap)
    steps: dict[int, list[tuple[int, int]]] = {byte: [] for byte in range(256)}
    node = 0
    while len(heap) > 1:
        low, high = heapq.heappop(heap), heapq.heappop(heap)
        for outcome, part in enumerate((low, high)):
            for byte in part[2]:
                steps[byte].append((node, outcome))
        node += 1
        heapq.heappush(heap, (low[0] + high[0], 256 + node, low[2] + high[2]))
    lengths = np.array([len(steps[byte]) for byte in range(256)])
    nodes, outcomes = np.zeros((2, 256, lengths.max()), np.int64)
    for byte, path in steps.items():
        nodes[byte, : len(path)], outcomes[byte, : len(path)] = zip(*reversed(path), strict=True)
    return nodes, outcomes, lengths


def decisions(found: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All decisions that spell these words: word number, outcome, and a slot for each context."""
    data = np.frombuffer(b" ".join(found) + b" ", np.uint8).astype(np.uint64)
    lengths = np.array([len(word) + 1 for word in found])
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    contexts, context = [], np.zeros(len(data), np.uint64)
    for back in range(1, max(CONTEXT_BYTES) + 1):
        earlier = np.zeros(len(data), np.uint64)
        earlier[back:] = data[:-back] + np.uint64(1)
        context = (context << np.uint64(9)) + np.where(place >= back, earlier, np.uint64(0))
        if back in CONTEXT_BYTES:
            contexts.append(mix(context))
    nodes, outcomes, path = byte_paths()
    byte = data.astype(np.int64)
    count = path[byte]
    symbol = np.repeat(np.arange(len(data)), count)
    depth = np.arange(len(symbol)) - np.repeat(np.cumsum(count) - count, count)
    node = (nodes[byte[symbol], depth].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    slots = np.stack([((context[symbol] ^ node) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - SLOT_BITS)).astype(np.int64) + (k << SLOT_BITS) for k, context in enumerate(contexts)])
    return np.repeat(np.arange(len(found)), lengths)[symbol], outcomes[byte[symbol], depth], slots


class Mixer:
    """Weights chosen by a gate, and a map that corrects the mixture."""

    def __init__(self, inputs: int, gates: int):
        self.weights = np.full((gates, inputs), 1 / inputs)
        self.seen = np.ones((gates, MAP_STEPS + 1))
        self.hits = np.tile(1 / (1 + np.exp(MAP_STEPS / 2 - np.arange(MAP_STEPS + 1))), (gates, 1))

    def predict(self, odds: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The mixture's probability of a one, the refined one, and the map's cells."""
        mixed = np.clip(np.einsum("kd,dk->d", odds, self.weights[gate]), -MAP_STEPS / 2 + 0.01, MAP_STEPS / 2 - 0.01)
        low = (mixed + MAP_STEPS / 2).astype(np.int64)
        part = mixed + MAP_STEPS / 2 - low
        table, cell = (self.hits / self.seen).ravel(), gate * (MAP_STEPS + 1) + low
        refined = table[cell] * (1 - part) + table[cell + 1] * part
        plain = 1 / (1 + np.exp(-mixed))
        return plain, np.clip((plain + refined) / 2, 1e-6, 1 - 1e-6), cell + (part >= 0.5)

    def learn(self, odds: np.ndarray, gate: np.ndarray, outcome: np.ndarray, rate: float = 0.02) -> None:
        """Adapt weights and map to the outcomes, a few at a time."""
        gates, inputs = self.weights.shape
        for start in range(0, len(gate), BATCH_DECISIONS):
            here = slice(start, start + BATCH_DECISIONS)
            plain, _, cell = self.predict(odds[:, here], gate[here])
            count = np.sqrt(np.maximum(np.bincount(gate[here], minlength=gates), 1))
            for i in range(inputs):
                self.weights[:, i] += rate * np.bincount(gate[here], odds[i, here] * (outcome[here] - plain), gates) / count
            self.hits += np.bincount(cell, outcome[here], self.hits.size).reshape(self.hits.shape)
            self.seen += np.bincount(cell, minlength=self.seen.size).reshape(self.seen.shape)


def log_odds(ones: np.ndarray, total: np.ndarray) -> np.ndarray:
    return np.log((ones + 0.4) / (total - ones + 0.4))


class Speller:
    """Predictions of spelled words: a table of log odds, not a number where nothing was seen, and its mixer."""

    def __init__(self, odds: np.ndarray, mixer: Mixer):
        self.odds, self.mixer = odds, mixer

    @staticmethod
    def inputs(odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = ~np.isnan(odds)
        return np.where(known, odds, 0), known.sum(axis=0)

    def word_scores(self, found: list[bytes]) -> np.ndarray:
        """The log10 probability of each word's spelling."""
        word, outcome, slots = decisions(found)
        _, one, _ = self.mixer.predict(*self.inputs(self.odds[slots]))
        return np.bincount(word, np.log10(np.where(outcome == 1, one, 1 - one)), len(found))


def is_held_out() -> Column:
    """Documents kept out of training, a seventh of them by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word stands in the documents; the empty word is the end of a text."""

    def count(batch: pa.RecordBatch):
        found = pc.value_counts(ended_words(batch["text"]).flatten())
        return {"word": found.field(0), "n": found.field(1)}

    return map_batches(documents(docs), count, COUNT_SCHEMA).groupBy("word").agg(F.sum("n").alias("n"))


def packed_counts(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The parts of a table of counts that are not all zero."""
    parts = counts.reshape(-1, PACKED_SLOTS)
    for some in batched(np.flatnonzero(parts.any(axis=1)).tolist(), 128):
        packed = [pa.compress(parts[i].tobytes(), "zstd", asbytes=True) for i in some]
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(packed)], names=COUNTED_SCHEMA.names)


def summed_counts(counted: DataFrame, made: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> dict[int, bytes]:
    """What is made of the sums of packed counts, by part; both counts are in one number, all decisions in the upper half, ones in the lower.

    Parts below zero are plain sums of floating-point numbers.
    """

    def add(table: pa.Table) -> pa.Table:
        if table["part"][0].as_py() < 0:
            found = sum(np.frombuffer(one.as_py()) for one in table["counts"])
        else:
            counts = sum(np.frombuffer(pa.decompress(one.as_py(), 8 * PACKED_SLOTS, "zstd"), np.int64) for one in table["counts"])
            found = made(counts & 0xFFFFFFFF, counts >> 32)
        return pa.table([table["part"][:1], pa.array([found.tobytes()])], names=COUNTED_SCHEMA.names)

    # One row for each part of the table, whatever the corpus.
    found = counted.groupBy("part").applyInArrow(add, COUNTED_SCHEMA).toArrow()
    return dict(zip(found["part"].to_pylist(), found["counts"].to_pylist(), strict=True))


def train_speller(counts: DataFrame) -> Speller:
    """Learn from all distinct words how words are spelled.

    Each task predicts a word from those before it and then counts it.  Tables
    are added up; weights and maps are averaged by the decisions behind them.
    """
    size = CONTEXTS << SLOT_BITS

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, mixer, n = np.zeros(size, np.int64), Mixer(CONTEXTS, CONTEXTS + 1), np.zeros(CONTEXTS + 1)
        found = chain.from_iterable(batch["word"].to_pylist() for batch in batches)
        for some in batched(found, CHUNK_WORDS):
            _, outcome, slots = decisions(some)
            seen = counts[slots]
            odds, gate = Speller.inputs(np.where(seen > 0, log_odds(seen & 0xFFFFFFFF, seen >> 32), np.nan))
            mixer.learn(odds, gate, outcome)
            n += np.bincount(gate, minlength=CONTEXTS + 1)
            for row in slots:
                np.add.at(counts, row, outcome + np.int64(1 << 32))
        share = np.repeat(n + 1e-9, CONTEXTS)
        learned = np.concatenate([mixer.weights.ravel() * share, mixer.hits.ravel(), share, mixer.seen.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([learned.tobytes()])], names=COUNTED_SCHEMA.names)
        yield from packed_counts(counts)

    # Hashed order, so that each task meets words of all kinds, and meets them alike when it runs again.
    spread = counts.select("word").repartition(SPELLING_TASKS, F.xxhash64("word")).sortWithinPartitions(F.xxhash64("word"))
    found = summed_counts(spread.mapInArrow(gather, COUNTED_SCHEMA), lambda ones, total: np.where(total > 0, log_odds(ones, total), np.nan).astype(np.float32))
    table, mixer = np.full((size // PACKED_SLOTS, PACKED_SLOTS), np.nan, np.float32), Mixer(CONTEXTS, CONTEXTS + 1)
    if learned := found.pop(-1, None):
        sums, shares = np.frombuffer(learned).reshape(2, -1)
        weights, hits = np.split(sums / shares, [mixer.weights.size])
        mixer.weights, mixer.hits, mixer.seen = weights.reshape(mixer.weights.shape), hits.reshape(mixer.hits.shape), np.ones_like(mixer.seen)
    for part, values in found.items():
        table[part] = np.frombuffer(values, np.float32)
    return Speller(table.ravel(), mixer)


class Code:
    """Binary codes of the common words, by how often they stand in the training text.

    Words without a code of their own share the last one, ``spelled``.
    """

    def __init__(self, found: list[bytes], times: np.ndarray, n_words: int):
        hashes = WordHashes().of(found)
        order = np.argsort(hashes)
        self.spelled, self.n_words = len(found), n_words
        self.words = pa.array([found[i] for i in order], pa.binary())
        self.hashes, self.times = np.append(hashes[order], np.uint64(0)), np.append(times[order], 0)
        heap = [(n, i) for i, n in enumerate([*times[order].tolist(), n_words - int(times.sum()) + 1])]
        heapq.heapify(heap)
        parent, side = np.full(2 * len(heap) - 1, -1), np.zeros(2 * len(heap) - 1, np.int64)
        symbol = np.arange(len(heap))
        for node in range(len(heap) - 1):
            low, high = heapq.heappop(heap), heapq.heappop(heap)
            parent[[low[1], high[1]]], side[high[1]] = node, 1
            heapq.heappush(heap, (low[0] + high[0], len(symbol) + node))
        # The decisions of every word, from its leaf up to the root.
        at, steps, n_symbols = symbol, [], len(symbol)
        while len(symbol := symbol[parent[at] >= 0]):
            at = at[parent[at] >= 0]
            steps.append((symbol, parent[at], side[at]))
            at = parent[at] + n_symbols
        symbol, node, outcome = (np.concatenate(column) for column in zip(*steps, strict=True)) if steps else np.zeros((3, 0), np.int64)
        order = np.argsort(symbol, kind="stable")
        self.steps = (2 * node + outcome)[order].astype(np.int32)
        self.lengths = np.bincount(symbol, minlength=n_symbols)
        self.starts = np.cumsum(self.lengths) - self.lengths
        # Up to five decisions in a row have their slots side by side, which spares most waits for memory.
        first, place = np.arange(n_symbols), np.ones(n_symbols, np.int64)
        for node in range(n_symbols - 3, -1, -1):
            up = parent[n_symbols + node]
            if place[up] < 16:
                first[node], place[node] = first[up], 2 * place[up] + side[n_symbols + node]
        self.salts = (mix(first.astype(np.uint64) + np.uint64(1)) >> np.uint64(64 - WORD_SLOT_BITS)).astype(np.int64) ^ place

    def read(self, texts: pa.ListArray | list[list[bytes]], known: WordHashes) -> tuple[pa.Array, np.ndarray, list[np.ndarray]]:
        """All words of some texts, their numbers, and for each context the slots that its decisions start from.

        Every text ends in the empty word, which also comes before its first one.
        """
        texts = as_arrow(texts, pa.list_(pa.binary()))
        flat = texts.flatten().cast(pa.binary())
        number = pc.fill_null(pc.index_in(flat, value_set=self.words), self.spelled).to_numpy().astype(np.int64)
        hashes, others = self.hashes[number], np.flatnonzero(number == self.spelled)
        hashes[others] = known.of(flat.take(pa.array(others)).to_pylist())
        last = np.roll(hashes, 1)
        before = np.roll(last, 1)
        lengths = pc.list_value_length(texts).to_numpy()
        before[np.cumsum(lengths) - lengths] = hashes[-1]
        contexts = mix(last), mix(last + mix(before + np.uint64(1)))
        return flat, number, [(context >> np.uint64(64 - WORD_SLOT_BITS)).astype(np.int64) + (k << WORD_SLOT_BITS) for k, context in enumerate(contexts)]

    def decisions(self, number: np.ndarray, contexts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """How many decisions code each word, their outcomes, and a slot for each context."""
        count = self.lengths[number]
        step = np.repeat(self.starts[number] - np.cumsum(count) + count, count)
        step += np.arange(len(step))
        step = self.steps[step]
        node, outcome = step >> 1, step & 1
        salt, slots = self.salts[node], [node + NODE_SLOTS]
        for context in contexts:
            slot = np.repeat(context, count)
            slot ^= salt
            slots.append(slot)
        return count, outcome, slots


# The slots without a context come after those of the contexts.
NODE_SLOTS = 2 << WORD_SLOT_BITS
N_SLOTS = NODE_SLOTS + CODED_WORDS


def levels(ones: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Steps of the log odds, finer where they are even."""
    ones, total = np.maximum(ones, 0), np.maximum(total, 0)
    part = 1 / (1 + np.exp(-log_odds(np.minimum(ones, total), total) / 2))
    return np.where(total > 0, 1 + (part * ((1 << LEVEL_BITS) - 1)).astype(np.int64), 0).astype(np.uint16)


def coded_slices(batch: pa.RecordBatch, code: Code, known: WordHashes) -> Iterator[tuple]:
    """Some documents at a time with the words of each and what :meth:`Code.read` tells of them."""
    for start in range(0, batch.num_rows, SLICE_DOCS):
        part = batch.slice(start, SLICE_DOCS)
        texts = ended_words(part["text"])
        yield part, pc.list_value_length(texts).to_numpy(), *code.read(texts, known)


def laid_out(code: Code, number: np.ndarray, contexts: list[np.ndarray]) -> Iterator[tuple]:
    """Some words at a time: which they are, and their :meth:`Code.decisions`."""
    for start in range(0, len(number), SLICE_WORDS):
        here = slice(start, start + SLICE_WORDS)
        yield here, *code.decisions(number[here], [context[here] for context in contexts])


def in_tasks(training: DataFrame, n_words: int) -> DataFrame:
    """The texts in no more tasks than there are words for, so that few tables travel; all cores have one."""
    return training.select("text").coalesce(max(training.sparkSession.sparkContext.defaultParallelism, n_words // TASK_WORDS))


def train_predictors(training: DataFrame, code: Broadcast) -> np.ndarray:
    """For every slot three levels of its log odds, side by side: as it is, without a zero, and without a one."""
    known = WordHashes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, times = np.zeros(N_SLOTS, np.int64), np.zeros(code.value.spelled + 1, np.int64)
        for batch in batches:
            for *_, number, contexts in coded_slices(batch, code.value, known):
                times += np.bincount(number, minlength=len(times))
                for _, _, outcome, (_, *slots) in laid_out(code.value, number, contexts):
                    added = outcome + np.int64(1 << 32)
                    for slot in slots:
                        np.add.at(counts, slot, added)
        # Without a context a word's decisions are the same wherever it stands.
        _, outcome, (nodes, *_) = code.value.decisions(np.arange(len(times)), [])
        np.add.at(counts, nodes, (outcome + np.int64(1 << 32)) * np.repeat(times, code.value.lengths))
        yield from packed_counts(counts)

    def made(ones: np.ndarray, total: np.ndarray) -> np.ndarray:
        return levels(ones, total) | levels(ones, total - 1) << LEVEL_BITS | levels(ones - 1, total - 1) << 2 * LEVEL_BITS

    table = np.zeros((N_SLOTS // PACKED_SLOTS, PACKED_SLOTS), np.uint16)
    for part, values in summed_counts(in_tasks(training, code.value.n_words).mapInArrow(count, COUNTED_SCHEMA), made).items():
        table[part] = np.frombuffer(values, np.uint16)
    return table.ravel()


def decision_cells(table: np.ndarray, outcome: np.ndarray, slots: list[np.ndarray], trains: np.ndarray | bool) -> np.ndarray:
    """The levels of all contexts and the outcome of each decision as one number."""
    own = np.where(trains, (1 + outcome) * LEVEL_BITS, 0).astype(np.uint16)
    cell = outcome.copy()
    for k, slot in enumerate(slots):
        cell += (table[slot] >> own & ((1 << LEVEL_BITS) - 1)).astype(np.int32) << (1 + k * LEVEL_BITS)
    return cell


def mixed_chances(seen: np.ndarray) -> np.ndarray:
    """The log10 probability of every cell's outcome, from how often each cell was seen."""
    zeros, ones = seen.reshape(-1, 2).T.astype(float)
    total, steps = zeros + ones, (1 << LEVEL_BITS) - 1
    level = np.arange(len(total)) >> (np.arange(3) * LEVEL_BITS)[:, None] & steps
    part = (np.maximum(level, 1) - 0.5) / steps
    odds = np.where(level > 0, 2 * np.log(part / (1 - part)), 0)
    gate, chance = (level[1] > 0) + 2 * (level[2] > 0), np.zeros(len(total))
    for one in range(4):
        here = gate == one
        inputs, weights = odds[:, here], np.full(3, 1 / 3)
        for _ in range(30):
            guess = 1 / (1 + np.exp(-np.clip(weights @ inputs, -12, 12)))
            slope = inputs @ (ones[here] - total[here] * guess) - (weights - 1 / 3)
            bend = (inputs * (total[here] * guess * (1 - guess))) @ inputs.T + np.eye(3)
            weights += np.clip(np.linalg.solve(bend, slope), -0.5, 0.5)
        chance[here] = 1 / (1 + np.exp(-np.clip(weights @ inputs, -12, 12)))
    chance = (ones + MIXTURE_WEIGHT * chance) / (total + MIXTURE_WEIGHT)
    return np.log10(np.stack([1 - chance, chance], axis=1)).ravel()


def train_mixture(training: DataFrame, code: Broadcast, table: Broadcast) -> np.ndarray:
    """Learn from every decision of the training text how to mix its predictors."""
    known, n_cells = WordHashes(), 2 << 3 * LEVEL_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(n_cells, np.int64)
        for batch in batches:
            for *_, number, contexts in coded_slices(batch, code.value, known):
                for _, _, outcome, slots in laid_out(code.value, number, contexts):
                    seen += np.bincount(decision_cells(table.value, outcome, slots, True), minlength=n_cells)
        here = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(here, pa.int32()), pa.array(seen[here])], names=CELL_SCHEMA.names)

    found = training.select("text").mapInArrow(count, CELL_SCHEMA).groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(n_cells, np.int64)
    seen[found["cell"].to_numpy()] = found["n"].to_numpy()
    return mixed_chances(seen)


def coded_words(counts: DataFrame) -> tuple[Code, int, int, int]:
    """The code of the common words, the least count of one, and the number of all words and of different ones.

    Words seen once are spelled, as new ones are.
    """
    sizes = counts.groupBy("n").agg(F.count("*").alias("different")).orderBy(F.desc("n")).toArrow()
    n, different = (sizes[name].to_numpy() for name in sizes.column_names)
    fits = n[(np.cumsum(different) < CODED_WORDS) & (n > 1)]
    n_words, least = int(n @ different), int(fits[-1]) if len(fits) else 1 + int(n.max(initial=0))
    common = counts.where(F.col("n") >= least).toArrow()
    return Code(common["word"].to_pylist(), common["n"].to_numpy().astype(np.int64), n_words), least, n_words, int(different.sum())


def packed_words(found: pa.Array, parts: int, known: WordHashes, **columns: np.ndarray) -> dict:
    """Words packed by the part of their hashes, each with a number."""
    part = (known.of(found.to_pylist()) >> np.uint64(32)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts + 1).astype(np.uint64))
    filled = np.flatnonzero(np.diff(ends))
    # No word has a space.
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), found.take(pa.array(order))), b" ").take(pa.array(filled))
    numbers = {name: [values[order[ends[i] : ends[i + 1]]].tobytes() for i in filled] for name, values in columns.items()}
    return {"part": filled, "words": joined} | {name: numbers.get(name, [None] * len(filled)) for name in ("times", "rows")}


def score_words(docs: DataFrame, held_out: Column, code: Broadcast, table: Broadcast, chances: Broadcast, parts: int) -> DataFrame:
    """The scores of all documents, and apart from them their packed words without a code."""
    known = WordHashes()

    def score(batch: pa.RecordBatch):
        for part, lengths, flat, number, contexts in coded_slices(batch, code.value, known):
            n, row_id = len(lengths), part["row_id"].to_numpy()
            doc, value = np.repeat(np.arange(n), lengths), np.zeros(n)
            trains = part["trains"].to_numpy(zero_copy_only=False)
            for here, count, outcome, slots in laid_out(code.value, number, contexts):
                of_doc = np.repeat(doc[here], count)
                value += np.bincount(of_doc, chances.value[decision_cells(table.value, outcome, slots, trains[of_doc])], n)
            times = code.value.times[number]
            scores = {
                "row_id": row_id,
                "doc_id": part["doc_id"],
                "n_bytes": lengths + np.bincount(doc, pc.binary_length(flat).to_numpy(), n).astype(np.int64),
                "n_tokens": lengths.astype(np.int64),
                "n_known": np.bincount(doc, times > 0, n).astype(np.int64),
                "known_log": np.bincount(doc, np.log10(times + 1), n),
                "score": value,
            }
            yield scores | {field.name: [None] * n for field in PACKED}
            others = np.flatnonzero(number == code.value.spelled)
            if len(others):
                packed = packed_words(flat.take(pa.array(others)), parts, known, rows=row_id[doc[others]])
                yield packed | {name: [None] * len(packed["part"]) for name in scores}

    numbered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", (~held_out).alias("trains"), F.monotonically_increasing_id().alias("row_id"))
    return map_batches(numbered, score, SCORED_SCHEMA)


def spelled_words(packed: DataFrame, counts: DataFrame, speller: Broadcast, parts: int) -> DataFrame:
    """For each document what its words without a code add to its sums; each different word is looked up and spelled once."""
    known = WordHashes()

    def pack(batch: pa.RecordBatch):
        return packed_words(batch["word"], parts, known, times=batch["n"].to_numpy())

    def spell(table: pa.Table) -> pa.Table:
        times, number, numbers, rows = {}, {}, [], []
        for some in table.select(["words", "times", "rows"]).to_batches():
            for found, counted, held in zip(*some.columns, strict=True):
                found = found.as_py().split(b" ")
                if counted.is_valid:
                    times.update(zip(found, np.frombuffer(counted.as_py(), np.int64).tolist(), strict=True))
                else:
                    numbers.append(np.fromiter((number.setdefault(word, len(number)) for word in found), np.int64, len(found)))
                    rows.append(np.frombuffer(held.as_py(), np.int64))
        if not rows:
            return pa.table({field.name: [] for field in SPELLED_SCHEMA}).cast(pa.schema([(f.name, pa.float64() if f in SUMS else pa.int64()) for f in SPELLED_SCHEMA]))
        seen = np.fromiter(map(times.get, number, repeat(0)), np.int64, len(number))
        score = np.concatenate([speller.value.word_scores(list(some)) for some in batched(number, CHUNK_WORDS)])
        of, (row_id, row) = np.concatenate(numbers), np.unique(np.concatenate(rows), return_inverse=True)
        sums = {"n_known": np.bincount(row, seen[of] > 0).astype(np.int64), "known_log": np.bincount(row, np.log10(seen + 1)[of]), "score": np.bincount(row, score[of])}
        return pa.table({"row_id": row_id} | sums)

    names = [field.name for field in PACKED]
    return packed.select(names).union(map_batches(counts, pack, T.StructType(PACKED))).groupBy("part").applyInArrow(spell, SPELLED_SCHEMA)


class Followers:
    """What followed each context in training, seen from every word without its own occurrence.

    The plain count over words in memory, which the predictors' tables agree with.
    """

    def __init__(self, context: np.ndarray, word: np.ndarray, trains: np.ndarray):
        _, context = np.unique(context, return_inverse=True)
        _, first, pair = np.unique(mix((context.astype(np.uint64) << np.uint64(32)) + word), return_index=True, return_inverse=True)
        together = np.bincount(pair, trains).astype(np.int64)
        different = np.bincount(context[first], together > 0).astype(np.int64)
        self.times = together[pair] - trains
        self.total = np.bincount(context, trains).astype(np.int64)[context] - trains
        self.different = different[context] - (trains & (together[pair] == 1))


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all documents by a model of those that are not held out.

    ``held_out`` is a condition on ``doc_id``.

    ``score`` and ``base_score`` are log10 probabilities of the whole text, by
    the mixture and by single words; ``bits_per_byte`` is what the mixture takes
    for the words and the breaks after them.
    """
    training, share = docs.where(~held_out), docs.sparkSession.sparkContext.broadcast
    counts = staged(word_counts(training), "word-counts")
    code, least, n_words, n_distinct = coded_words(counts)
    code = share(code)
    table = share(train_predictors(training, code))
    chances, speller = share(train_mixture(training, code, table)), share(train_speller(counts))
    parts = LEAST_PARTS + (n_words - int(code.value.times.sum())) // GROUP_WORDS
    scored = staged(score_words(docs, held_out, code, table, chances, parts), "scored-documents")
    spelled = spelled_words(scored.where("part is not null"), counts.where(F.col("n") < least), speller, parts)
    summed = (
        scored.where("part is null")
        .unionByName(spelled, allowMissingColumns=True)
        .groupBy("row_id")
        .agg(*(F.max(name).alias(name) for name in ("doc_id", "n_bytes", "n_tokens")), *(F.sum(name).alias(name) for name in ("n_known", "known_log", "score")))
    )
    return summed.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(n_words).cast("long").alias("train_tokens"),
        (F.col("known_log") - F.col("n_tokens") * math.log10(n_words + n_distinct + 1)).alias("base_score"),
        "score",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of a folder's documents, by a model of those that are not held out."""
    docs = read_table(spark, folder, "documents")
    return score_documents(docs, is_held_out())
