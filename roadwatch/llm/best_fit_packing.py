"""Documents packed into training sequences of a fixed length, by best fit.

Only documents longer than a sequence are cut.  The pieces are placed from the
longest to the shortest, each into the smallest gap that holds it; where no gap
does, new sequences open.

Pieces of one length are alike, and so are sequences with gaps of one size.  A
round therefore takes all pieces of a length at once and sweeps up the sizes of
the gaps: as many pieces as fit go to the next size, the gaps shrink, and the
round goes on until the length is used up.  Pieces that compete for a gap are
told apart by their rank within their length.  The rounds need only the number
of pieces of each length, which is at most one number for each token of a
sequence however large the corpus; ranks are given, and pieces sent to their
places, where the pieces lie.

Rules for odd rows: a null or empty text is a piece of one token, the end id.
Rows without an id, and rows that share one, are packed each for itself.  An
empty table gives no rows.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.text import documents, map_batches, read_table, staged
from roadwatch.llm.token_packing import END_ID, TOKENIZER_FILE, grouped, word_encoder

SEQUENCE_TOKENS = 4096

PIECE = [
    T.StructField("doc_id", T.LongType()),
    T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()),
]
# Where a piece was made, and how many of its length were made there before it.
MADE = [T.StructField("made_in", T.IntegerType()), T.StructField("made_before", T.LongType())]
PLACE = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The ids of every document, closed with an end id and cut into pieces of at most ``size``."""
    schema = T.StructType(PIECE + MADE)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        task, arrow, encoder = TaskContext.get().partitionId(), to_arrow_schema(schema), word_encoder(tokenizer_file)
        made = np.zeros(size + 1, np.int64)
        for doc_ids, texts in grouped(batches):
            rows = []
            for doc_id, encoded in zip(doc_ids, encoder.encode(texts), strict=True):
                ids = encoded + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, int(made[length])))
                    made[length] += 1
            columns = [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), arrow, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return documents(docs).mapInArrow(cut, schema)


@dataclass
class Placements:
    """Which pieces go where; each entry stands for consecutive ranks of one length.

    The pieces from ``rank`` on fill the sequences from ``sequence`` on, ``each``
    of them in every one, starting at ``offset``.
    """

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks."""
        # One number orders placements by length, then rank; ranks stay below 2**48.
        starts = (self.length << 48) + self.rank
        at = np.searchsorted(starts, (length << 48) + rank, "right") - 1
        sequence, place = np.divmod(rank - self.rank[at], self.each[at])
        return self.sequence[at] + sequence, self.offset[at] + place * length


def best_fit(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> Placements:
    """Place ``counts[length]`` pieces of every length into sequences of ``size``."""
    sizes: list[int] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    opened, made = 0, []

    def add(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                fresh = -(-left // (size // length))
                add(size, opened, fresh)
                opened += fresh
            gap = sizes[at]
            first, count = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            each = gap // length
            used = min(count, -(-left // each))
            placed = min(left, used * each)
            made.append((length, rank, first, each, size - gap))
            # The last sequence used may take fewer than the others.
            last = placed - (used - 1) * each
            add(gap - each * length, first, used - 1)
            add(gap - last * length, first + used - 1, 1)
            add(gap, first + used, count - used)
            rank, left = rank + placed, left - placed
    made.sort()
    return Placements(*np.array(made, np.int64).reshape(-1, 5).T)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    Sequences are filled from 0 without gaps.
    """
    pieces = staged(token_pieces(docs, tokenizer_file, size, end_id), "token-pieces")
    in_task = pieces.groupBy("length", "made_in").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("made_in").rowsBetween(Window.unboundedPreceding, -1)
    ranks = in_task.withColumn("first_rank", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    placements = best_fit(counts, size)

    def place(batch: pa.RecordBatch) -> dict:
        length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
        sequence, offset = placements.of(length, rank)
        return {name: batch[name] for name in (field.name for field in PIECE)} | {"sequence_id": sequence, "offset": offset}

    rank = (F.col("first_rank") + F.col("made_before")).alias("rank")
    ranked = pieces.join(ranks, ["length", "made_in"]).select(*(field.name for field in PIECE), rank)
    return map_batches(ranked, place, T.StructType(PIECE + PLACE))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of a folder into sequences of 4096 tokens."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file)
