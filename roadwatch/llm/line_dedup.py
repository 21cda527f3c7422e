"""Lines that repeat over a corpus, found by segment-partition edit joins.

Of lines that are equal but for a few edits only the first stays, in the order
of ``doc_id`` and place.  Two lines are alike within one edit of a character, or
within one edit of a word for every ten words of the shorter line.

* A line within t edits of another must hold one of the other's t+1 segments
  unchanged.  So every distinct line gives the hashes of its segments, and looks
  up the substrings that could be a segment of a line like it.
* For characters the segments are also nearly in place.  For words every run as
  long as a segment is looked up, whatever its place, which takes time in
  proportion to the line; a table of bits drops nearly all runs that are
  nobody's segment.
* Segments are brought together as packed numbers, and only those that different
  lines share become rows.
* A parity sketch of the letter pairs or words, where one edit turns only a few
  bits, keeps unlike lines that share a segment from being paired; the rest is
  verified by the edit distance.
* Lines that share a segment of words are first compared with the earliest of
  them; only those that it does not explain meet the others.

Characters of scripts written without spaces count as words.

Rules for odd rows: null texts stay null and empty texts empty.  Lines of under
``MIN_CHARS`` characters are left alone, since so short lines repeat by chance.
Rows without a ``doc_id`` come last in the order and share one place there; rows
that share an id share its places, and equal rows all stay.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.text import documents, map_batches, mix, read_table, staged

MAX_EDITS = 1
# A line of this many words can have one of them exchanged, one of twice as many two.
WORDS_PER_EDIT = 10
# From here on the edits of words cover every edit of one character.
LONG_LINE_WORDS = 33
MIN_CHARS = 20
LAST_ID = (1 << 63) - 1
# Slots for the lines whose texts are needed and the documents that lose some; bounds the tables sent to all executors.
KEY_SLOTS = 1 << 20
# Lines whose characters are laid out at once; bounds a worker's memory.
SLICE_LINES = 1000
# An odd factor and its inverse modulo 2**64, for hashes of substrings.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
# Words in a segment, by the tens of words in a line, from one on.
SEGMENT_WORDS = np.array([5, 6, 7, 8])
# Powers of two for the table of bits, which has BITS_PER_SEGMENT for each segment
# within these bounds.  A fuller table only lets more runs pass that match nothing.
BIT_TABLES = (16, 30)
BITS_PER_SEGMENT = 16
# Segments that one task brings together, at most on average, and the least number of such tasks.
GROUP_SEGMENTS = 1 << 21
LEAST_PARTS = 8
BATCH_ROWS = 1 << 16
# A word, or one character of a script that is written without spaces.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\U00020000-\U0003ffff"
WORD = re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")

LONGS = T.ArrayType(T.LongType())
LIST_KIND = pa.list_(pa.field("element", pa.int64()))
# A line, its sketches and its segments: of words, of characters, and what it could share of the latter with others.
MARK_SCHEMA = T.StructType(
    [
        *(T.StructField(name, T.LongType()) for name in ("doc", "place", "key", "n_words", "sketch", "sketch_2", "letters")),
        *(T.StructField(name, LONGS) for name in ("word_segments", "segments", "probes")),
    ]
)
# Many segments with the keys of their lines, and whether they are the line's own.
PACKED_SCHEMA = T.StructType([T.StructField("part", T.LongType()), *(T.StructField(name, T.BinaryType()) for name in ("segment", "key", "own"))])
SHARED_SCHEMA = T.StructType([T.StructField("segment", T.LongType()), T.StructField("key", T.LongType()), T.StructField("own", T.BooleanType())])
PAIR_SCHEMA = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


@lru_cache(maxsize=4)
def powers(factor: int, size: int) -> np.ndarray:
    return np.cumprod(np.full(size, factor, np.uint64))


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """For every code point whether it is white space (1), a word by itself (2) or part of a word (0)."""
    kinds = np.array([chr(code).isspace() for code in range(0x3001)]).astype(np.uint8)
    kinds = np.concatenate([kinds, np.zeros(0x110000 - len(kinds), np.uint8)])
    for low, high in re.findall("(.)-(.)", UNSPACED):
        kinds[ord(low) : ord(high) + 1] = 2
    return kinds


class LineBlock:
    """The characters of several lines, laid out for hashes of any substring.

    A substring's hash is a polynomial of its characters modulo 2**64, the
    difference of two prefix sums.  Unlike substrings that share a hash only
    cost a comparison.
    """

    def __init__(self, lines: list[str]):
        codes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.lengths = np.array([len(line) for line in lines], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.codes = codes
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        # Few sizes, so that the powers are at hand.
        size = 1 << len(codes).bit_length()
        np.cumsum(mix(codes + np.uint64(1)) * powers(FACTOR, size)[: len(codes)], out=self.sums[1:])
        self.scale = powers(INVERSE, size)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words of all lines, as :func:`line_words` cuts them, and the number of each line's words."""
        kind = character_kinds()[self.codes]
        # A word begins after a break and ends before one.
        breaks = np.ones(len(kind) + 1, bool)
        breaks[1:-1] = (kind[1:] != 0) | (kind[:-1] != 0)
        breaks[self.starts] = True
        start, end = np.flatnonzero(breaks[:-1] & (kind != 1)), np.flatnonzero(breaks[1:] & (kind != 1)) + 1
        value = (self.sums[end] - self.sums[start]) * self.scale[start]
        return mix(value), np.diff(np.searchsorted(start, np.append(self.starts, len(kind))))

    def segment_hashes(self, rows: np.ndarray, at: np.ndarray, size: np.ndarray, length: np.ndarray, number: int) -> np.ndarray:
        """Hashes of substrings as segment ``number`` of lines of the given lengths."""
        start = self.starts[rows] + at
        value = (self.sums[start + size] - self.sums[start]) * self.scale[start]
        return mix(value + mix((length * 64 + number + 1).astype(np.uint64)))

    def pair_sketches(self) -> np.ndarray:
        """Parities of how many letter pairs of each line fall on each of 64 bits."""
        bits = np.zeros(len(self.codes), np.uint64)
        mixed = (self.codes[:-1] * np.uint64(FACTOR) + self.codes[1:]) * np.uint64(0xD6E8FEB86659FD93)
        bits[:-1] = np.uint64(1) << (mixed >> np.uint64(58))
        # The last letter of a line makes no pair with the next line.
        bits[self.starts + self.lengths - 1] = 0
        return np.bitwise_xor.reduceat(bits, self.starts)


def segment_places(length: np.ndarray, edits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Start and length of each of the edits + 1 segments, as even as can be."""
    parts = edits + 1
    short, longer = np.divmod(length, parts)
    return [(i * short + np.maximum(0, i - parts + longer), short + (i >= parts - longer)) for i in range(parts)]


def own_segments(block: LineBlock, edits: int):
    """Line numbers and hashes of every line's own segments."""
    rows = np.arange(len(block.lengths))
    for i, (at, size) in enumerate(segment_places(block.lengths, edits)):
        yield rows, block.segment_hashes(rows, at, size, block.lengths, i)


def probed_segments(block: LineBlock, edits: int):
    """Line numbers and hashes of the substrings that a line as long or up to ``edits`` shorter could have as a segment.

    Before segment i there can be at most i edits, and behind it at most the
    other segments' number; that bounds how far it can have moved.
    """
    for less in range(edits + 1):
        length = block.lengths - less
        for i, (at, size) in enumerate(segment_places(length, edits)):
            low = np.maximum(0, np.maximum(at - i, at + less - (edits - i)))
            high = np.minimum(block.lengths - size, np.minimum(at + i, at + less + (edits - i)))
            for step in range(2 * edits + 1):
                rows = np.flatnonzero((low + step <= high) & (length > 0))
                yield rows, block.segment_hashes(rows, low[rows] + step, size[rows], length[rows], i)


def within_edits(a: Sequence, b: Sequence, edits: int) -> bool:
    """Whether two texts or lists are at most ``edits`` insertions, deletions or exchanges apart.

    Diagonal k pairs a[i] with b[i + k].  For each number of edits it is known how
    much of ``a`` every diagonal can use up; equal items lead on for free.
    """
    goal = len(b) - len(a)
    reach = {0: 0}
    for used in range(edits + 1):
        last, reach = reach, {}
        # Diagonals from which the edits left over do not lead to the end are left out.
        for k in range(max(-used, goal - edits + used), min(used, goal + edits - used) + 1):
            at = max(last.get(k, -2) + 1, last.get(k + 1, -2) + 1, last.get(k - 1, -2)) if used else 0
            if at < 0:
                continue
            end = min(len(a), len(b) - k)
            at = min(at, end)
            while at < end and a[at] == b[at + k]:
                at += 1
            if k == goal and at == len(a):
                return True
            reach[k] = at
    return False


def line_words(line: str) -> list[str]:
    return line.split() if line.isascii() else WORD.findall(line)


def within_word_edits(a: str, b: str) -> bool:
    """Whether the lines are alike but for one word in ``WORDS_PER_EDIT`` of the shorter one."""
    found = line_words(a), line_words(b)
    edits = min(map(len, found)) // WORDS_PER_EDIT
    # Each edit leaves at most one word of the longer line without its like, wherever that stands.
    longer, shorter = sorted(found, key=len, reverse=True)
    return (Counter(longer) - Counter(shorter)).total() <= edits and within_edits(*found, edits)


class WordRuns:
    """Hashes of the runs of words of several lines, each of ``WORDS_PER_EDIT`` words at least."""

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray):
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        self.hashes = hashes
        self.runs = np.zeros((len(SEGMENT_WORDS), len(hashes)), np.uint64)
        total = np.zeros(len(hashes), np.uint64)
        for i in range(SEGMENT_WORDS[-1]):
            # An odd factor for each place keeps the order of the words.
            total[: len(hashes) - i] += hashes[i:] * np.uint64(FACTOR * (2 * i + 1) % 2**64)
            if i + 1 >= SEGMENT_WORDS[0]:
                self.runs[i + 1 - SEGMENT_WORDS[0]] = total

    @staticmethod
    def kind(length: np.ndarray) -> np.ndarray:
        """Which of the segment sizes lines of this length have."""
        return np.minimum(length // WORDS_PER_EDIT, len(SEGMENT_WORDS)) - 1

    @staticmethod
    def length_class(length: np.ndarray) -> np.ndarray:
        """Lines of like length share a class or have neighbouring ones."""
        return np.floor(3 * np.log2(length)).astype(np.int64)

    def tagged(self, at: np.ndarray, kind: np.ndarray, length_class: np.ndarray) -> np.ndarray:
        return mix(self.runs[kind, at] + mix((length_class * 8 + kind + 1).astype(np.uint64)))

    def sketches(self) -> dict[str, np.ndarray]:
        """Parities of how many words of each line fall on each of 128 bits."""
        mixed = mix(self.hashes)
        bits, second = np.uint64(1) << (mixed >> np.uint64(58)), (mixed & np.uint64(1)).astype(bool)
        halves = {"sketch": np.where(second, 0, bits), "sketch_2": np.where(second, bits, 0)}
        return {name: np.bitwise_xor.reduceat(half.astype(np.uint64), self.starts).view(np.int64) for name, half in halves.items()}

    def own_places(self) -> tuple[np.ndarray, np.ndarray]:
        """Line numbers and first words of every line's own segments, one more than its edits."""
        count = self.lengths // WORDS_PER_EDIT + 1
        rows = np.repeat(np.arange(len(count)), count)
        number = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)
        return rows, self.starts[rows] + number * SEGMENT_WORDS[self.kind(self.lengths)[rows]]

    def own(self) -> tuple[np.ndarray, np.ndarray]:
        """Line numbers and hashes of every line's own segments."""
        rows, at = self.own_places()
        return rows, self.tagged(at, self.kind(self.lengths)[rows], self.length_class(self.lengths)[rows])

    def probed(self):
        """Line numbers and hashes of all runs that a line as long or shorter could have as a segment, without the line's own segments."""
        # The shortest line whose edits allow for the difference in length.
        least = np.maximum(WORDS_PER_EDIT, self.lengths * WORDS_PER_EDIT // (WORDS_PER_EDIT + 1))
        rows = np.repeat(np.arange(len(self.lengths)), self.lengths)
        left = np.repeat(self.starts + self.lengths, self.lengths) - np.arange(len(rows))
        kinds, classes = ([of(least), of(self.lengths)] for of in (self.kind, self.length_class))
        own = self.own_places()[1]
        for i in (0, 1):
            for j in (0, 1):
                # Where both lengths have the same kind or class it is taken once.
                new = ((i == 1) | (kinds[0] != kinds[1])) & ((j == 1) | (classes[0] != classes[1]))
                taken = new[rows] & (left >= SEGMENT_WORDS[kinds[i]][rows])
                if i and j:
                    taken[own] = False
                at = np.flatnonzero(taken)
                yield rows[at], self.tagged(at, kinds[i][rows[at]], classes[j][rows[at]])


def corpus_lines(docs: DataFrame) -> DataFrame:
    """Every long enough line with its document, its place there and its hash."""
    lines = documents(docs).select(
        F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc"), F.posexplode(F.split("text", "\n", -1)).alias("place", "line")
    )
    return lines.where(F.char_length("line") >= MIN_CHARS).withColumn("key", F.xxhash64("line"))


def word_runs(block: LineBlock) -> tuple[np.ndarray, np.ndarray, WordRuns | None]:
    """How many words each line has, which lines have enough to exchange some, and the runs of words of these."""
    hashes, n_words = block.words()
    enough = n_words >= WORDS_PER_EDIT
    return n_words, np.flatnonzero(enough), WordRuns(hashes[np.repeat(enough, n_words)], n_words[enough]) if enough.any() else None


def line_marks(docs: DataFrame, edits: int) -> DataFrame:
    """Every long enough line with what tells whether others are like it."""

    def lists(rows: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
        ends = np.cumsum(np.bincount(rows, minlength=n))
        values = values[np.argsort(rows, kind="stable")].view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(values)).cast(LIST_KIND)

    def mark(batch: pa.RecordBatch):
        for start in range(0, batch.num_rows, SLICE_LINES):
            some = batch.slice(start, SLICE_LINES)
            lines, n = some["line"].to_pylist(), some.num_rows
            n_words, enough, runs = word_runs(LineBlock(lines))
            columns = {name: some[name] for name in ("doc", "place", "key")} | {"n_words": n_words}
            none = np.zeros(0, np.int64), np.zeros(0, np.uint64)
            rows, found = runs.own() if runs else none
            columns["word_segments"] = lists(enough[rows], found, n)
            for name, sketch in (runs.sketches() if runs else dict.fromkeys(("sketch", "sketch_2"), none[0])).items():
                columns[name] = np.zeros(n, np.int64)
                columns[name][enough] = sketch
            short = np.flatnonzero(n_words < LONG_LINE_WORDS)
            block = LineBlock([lines[i] for i in short]) if len(short) else None
            columns["letters"] = np.zeros(n, np.int64)
            if block:
                columns["letters"][short] = block.pair_sketches().view(np.int64)
            for name, hashes in (("segments", own_segments), ("probes", probed_segments)):
                rows, found = (np.concatenate(part) for part in zip(*hashes(block, edits), strict=True)) if block else none
                columns[name] = lists(short[rows], found, n)
            yield columns

    return map_batches(corpus_lines(docs).select("doc", F.col("place").cast("long").alias("place"), "key", "line"), mark, MARK_SCHEMA)


def packed(segment: np.ndarray, key: np.ndarray, own: np.ndarray, parts: int) -> dict:
    """Segments packed by the part of the hashes that they fall in."""
    part = segment >> np.uint64(32)
    part %= np.uint64(parts)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(1, parts).astype(np.uint64))
    columns = {name: [some.tobytes() for some in np.split(values[order], cuts)] for name, values in (("segment", segment), ("key", key), ("own", own))}
    return {"part": np.arange(parts)} | columns


def shared_segments(parts: DataFrame) -> DataFrame:
    """The packed segments that different lines share and at least one of them owns."""

    def bring_together(table: pa.Table) -> pa.Table:
        kinds = {"segment": np.int64, "key": np.int64, "own": bool}
        segment, key, own = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in kinds.items())
        order = np.argsort(segment)
        segment, key, own = segment[order], key[order], own[order]
        if len(segment):
            first = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
            shared = (np.minimum.reduceat(key, first) != np.maximum.reduceat(key, first)) & np.logical_or.reduceat(own, first)
            here = np.flatnonzero(np.repeat(shared, np.diff(np.append(first, len(segment)))))
            segment, key, own = segment[here], key[here], own[here]
        return pa.table({"segment": segment, "key": key, "own": own})

    return parts.groupBy("part").applyInArrow(bring_together, SHARED_SCHEMA).groupBy("segment", "key").agg(F.bool_or("own").alias("own"))


def similar_lines(marks: DataFrame, firsts: DataFrame, docs: DataFrame, edits: int) -> DataFrame:
    """Pairs of keys of different lines within so many edits of characters; long lines are left out."""
    size = marks.agg(F.sum(F.size("segments") + F.size("probes"))).first()[0] or 0
    parts = LEAST_PARTS + size // GROUP_SEGMENTS

    def pack(batch: pa.RecordBatch):
        key, found, own = batch["key"].to_numpy(), [], []
        for name in ("segments", "probes"):
            found.append((np.repeat(key, np.diff(batch[name].offsets.to_numpy())), batch[name].flatten().to_numpy().view(np.uint64)))
            own.append(np.full(len(found[-1][0]), name == "segments"))
        keys, segments = (np.concatenate(part) for part in zip(*found, strict=True))
        return packed(segments, keys, np.concatenate(own), parts)

    shared = shared_segments(map_batches(marks.select("key", "segments", "probes"), pack, PACKED_SCHEMA))
    shared = staged(shared.join(firsts.select("key", "line.letters"), "key"), "shared-letters")
    index, probes = shared.where("own").alias("i"), shared.alias("p")
    differing = F.bit_count(F.col("i.letters").bitwiseXOR(F.col("p.letters")))
    joined = index.join(probes, (F.col("i.segment") == F.col("p.segment")) & (F.col("i.key") != F.col("p.key")) & (differing <= 4 * edits))
    return verified(joined.select(F.least("i.key", "p.key").alias("a"), F.greatest("i.key", "p.key").alias("b")), docs, lambda a, b: within_edits(a, b, edits))


def verified(pairs: DataFrame, docs: DataFrame, alike: Callable[[str, str], bool]) -> DataFrame:
    """The pairs of keys whose lines are alike."""
    pairs = staged(pairs.distinct(), "line-pairs")
    # At most KEY_SLOTS numbers; they keep most other lines out of the shuffle.
    keys = pairs.select(F.col("a").alias("key")).union(pairs.select("b"))
    slots = F.broadcast(keys.select(F.pmod("key", F.lit(KEY_SLOTS)).alias("slot")).distinct())
    texts = corpus_lines(docs).select("key", "line", F.pmod("key", F.lit(KEY_SLOTS)).alias("slot"))
    texts = texts.join(slots, "slot", "left_semi").groupBy("key").agg(F.first("line").alias("line"))
    for name in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("key").alias(name), F.col("line").alias(f"line_{name}")), name)

    def verify(batch: pa.RecordBatch):
        near = pa.array([alike(a.as_py(), b.as_py()) for a, b in zip(batch["line_a"], batch["line_b"], strict=True)], pa.bool_())
        return {"a": batch["a"].filter(near), "b": batch["b"].filter(near)}

    return map_batches(pairs, verify, PAIR_SCHEMA)


def bit_slots(segment: np.ndarray, table: int) -> list[np.ndarray]:
    """The two bits of each segment in a table of so many bits (a power of two)."""
    return [segment >> np.uint64(64 - table), segment & np.uint64((1 << table) - 1)]


def bit_table(marks: DataFrame, size: int) -> np.ndarray:
    """Two bits for every segment of words, in 64-bit words."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << (size - 6), np.uint64)
        for batch in batches:
            slots = np.unique(np.concatenate(bit_slots(batch["word_segments"].flatten().to_numpy().view(np.uint64), size)))
            if len(slots):
                word = slots >> np.uint64(6)
                first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
                table[word[first]] |= np.bitwise_or.reduceat(np.uint64(1) << (slots & np.uint64(63)), first)
        found = table.view(np.int64)
        at = np.flatnonzero(found)
        for start in range(0, len(at), BATCH_ROWS):
            some = at[start : start + BATCH_ROWS]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], names=["at", "bits"])

    found = marks.select("word_segments").mapInArrow(bits, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << (size - 6), np.int64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint64)


def may_be_alike(a: str, b: str) -> Column:
    """Whether lengths and sketches of two lines allow so few edits of words."""
    edits = F.floor(F.least(f"{a}.n_words", f"{b}.n_words") / WORDS_PER_EDIT)
    differing = sum(F.bit_count(F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}"))) for name in ("sketch", "sketch_2"))
    return (F.abs(F.col(f"{a}.n_words") - F.col(f"{b}.n_words")) <= edits) & (differing <= 2 * edits)


def lines_with_like_words(marks: DataFrame, firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs of keys of lines that are alike but for a few words; each line that an earlier one is like is in a pair with such a one."""
    n_own = marks.agg(F.sum(F.size("word_segments"))).first()[0] or 0
    size = min(max((BITS_PER_SEGMENT * n_own).bit_length(), BIT_TABLES[0]), BIT_TABLES[1])
    table, parts = docs.sparkSession.sparkContext.broadcast(bit_table(marks, size)), LEAST_PARTS + n_own // GROUP_SEGMENTS

    def pack(batch: pa.RecordBatch):
        """Each line's own segments, and its other runs that may be a segment of some line."""
        for start in range(0, batch.num_rows, SLICE_LINES):
            some = batch.slice(start, SLICE_LINES)
            _, enough, runs = word_runs(LineBlock(some["line"].to_pylist()))
            if runs is None:
                continue
            kept = [runs.own()]
            for rows, found in runs.probed():
                for slot in (0, 1):
                    at = bit_slots(found, size)[slot]
                    here = np.flatnonzero(table.value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1))
                    rows, found = rows[here], found[here]
                kept.append((rows, found))
            rows, found = (np.concatenate(part) for part in zip(*kept, strict=True))
            yield packed(found, some["key"].to_numpy()[enough[rows]], np.arange(len(rows)) < len(kept[0][0]), parts)

    every = shared_segments(map_batches(corpus_lines(docs).select("key", "line"), pack, PACKED_SCHEMA)).join(firsts.select("key", "line"), "key")
    group = Window.partitionBy("segment")
    shared = staged(every.withColumn("first", F.min(F.when(F.col("own"), F.col("line"))).over(group)), "shared-segments")
    # The later line of a pair comes first.
    to_first = shared.where((F.col("key") != F.col("first.key")) & may_be_alike("line", "first"))
    pairs = to_first.select(F.greatest("line", "first")["key"].alias("a"), F.least("line", "first")["key"].alias("b"))
    explained = staged(verified(pairs, docs, within_word_edits), "like-lines")
    later = shared.join(explained.select(F.col("a").alias("key")).distinct(), "key", "left_anti").select("segment", F.col("line").alias("later"), "own")
    earlier = shared.where(F.col("key") != F.col("first.key")).select("segment", F.col("line").alias("earlier"), F.col("own").alias("own_too"))
    others = later.join(earlier, "segment").where((F.col("later") > F.col("earlier")) & (F.col("own") | F.col("own_too")) & may_be_alike("later", "earlier"))
    return explained.unionByName(verified(others.select(F.col("later.key").alias("a"), F.col("earlier.key").alias("b")), docs, within_word_edits))


def repeated_lines(docs: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """Places of the lines that an earlier line repeats: ``doc``, ``place`` and ``key``."""
    marks = staged(line_marks(docs, edits), "lines")
    lines = marks.select("doc", "place", "key")
    line = F.struct("doc", "place", "key", "n_words", "sketch", "sketch_2", "letters")
    firsts = staged(marks.groupBy("key").agg(F.min(line).alias("line"), F.count("*").alias("copies")), "first-lines")
    pairs = similar_lines(marks, firsts, docs, edits).unionByName(lines_with_like_words(marks, firsts, docs))
    firsts = firsts.select("key", F.struct("line.doc", "line.place").alias("first"), "copies")
    for name in ("a", "b"):
        pairs = pairs.join(firsts.select(F.col("key").alias(name), F.col("first").alias(f"first_{name}")), name)
    later = pairs.select(F.when(F.col("first_a") < F.col("first_b"), F.col("b")).otherwise(F.col("a")).alias("key")).distinct()
    repeated = firsts.join(later.withColumn("later", F.lit(True)), "key", "left").where("copies > 1 or later")
    return (
        lines.join(repeated, "key")
        .where(F.col("later").isNotNull() | (F.struct("doc", "place") != F.col("first")))
        .select("doc", "place", "key")
        .distinct()
    )


def without_repeated_lines(docs: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """The documents with repeated lines taken out of ``text``.

    All other columns stay; ``n_lines_removed`` is added, in place of a column
    of that name.
    """
    gone = staged(repeated_lines(docs, edits).groupBy("doc").agg(F.collect_list(F.struct("place", "key")).alias("gone")), "repeated-lines")
    # One struct holds the document's own columns, so that no name can clash.
    held = docs.select(F.struct("*").alias("document"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"))
    # At most KEY_SLOTS numbers; they keep most documents that lose nothing out of the shuffle.
    slot = F.pmod("doc", F.lit(KEY_SLOTS)).alias("slot")
    slots, held = F.broadcast(gone.select(slot).distinct()), held.select("*", slot)
    may_lose = held.join(slots, "slot", "left_semi").join(gone, "doc", "left")
    found = may_lose.unionByName(held.join(slots, "slot", "left_anti"), allowMissingColumns=True)
    split = found.select("document", "gone", F.split("document.text", "\n", -1).alias("lines"))
    here = F.filter("gone", lambda line: F.xxhash64(F.get("lines", line["place"])) == line["key"])
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    # Sets of places, unlike a search for each line, take time in proportion to the lines.
    left = F.array_except(places, F.transform(here, lambda line: line["place"]))
    kept = F.transform(left, lambda place: F.get("lines", place))
    cut = split.select(
        "document", F.when(F.col("gone").isNull() | F.col("lines").isNull(), F.col("lines")).otherwise(kept).alias("kept"), F.size("lines").alias("n_lines")
    )
    columns = [
        F.array_join("kept", "\n").alias(name) if name == "text" else F.col("document")[name].alias(name)
        for name in docs.columns
        if name != "n_lines_removed"
    ]
    return cut.select(*columns, F.coalesce(F.col("n_lines") - F.size("kept"), F.lit(0)).alias("n_lines_removed"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder without the lines that others repeat."""
    cleaned = without_repeated_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines_removed", "text")
