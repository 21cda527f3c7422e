"""Hard negatives for contrastive training, by exact integer scores.

Every component of a vector becomes a whole number, so a score is an exact
inner product and no ordering hangs on rounding.  The candidates' components
are shifted to be non-negative, and those of several candidates are laid side
by side in the fields of one wide number.  One multiplication by an anchor's
component then serves all of them, and their scores are read from the fields of
the sum.  The wide numbers lie within the 53 exact bits of a double, which lets
the matrix product of numpy do the work.

The rows are dealt over groups of bounded size and every anchor visits every
group, once to find its positives and once for the negatives they ask for.  A
task holds one group and a slice of anchors, whatever the number of rows.

Rules for odd rows: a row takes no part if its id, label or vector is null, the
vector is empty, or a component is null, not finite, or 2**26 or more once scaled.  Of rows that
share an id the first by label, then vector, counts.  Vectors of different
lengths are no partners.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.text import map_batches, staged

SCALE = 256
LARGEST = 1 << 26
ANCHOR_EVERY = 50
POSITIVES = 5
NEGATIVES = 3
# A negative scores between these percentages of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 50, 95

# Candidates that one task holds, and anchors it scores at a time.
GROUP_ROWS = 8192
ANCHORS_AT_ONCE = 256
EXACT_BITS = 53

VECTOR_SCHEMA = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("label", T.LongType()),
        T.StructField("vector", T.BinaryType()),
    ]
)
PARTNER_SCHEMA = T.StructType(
    [
        T.StructField("anchor_id", T.LongType()),
        T.StructField("positive_id", T.LongType()),
        T.StructField("positive_score", T.LongType()),
        T.StructField("partner_id", T.LongType()),
        T.StructField("score", T.LongType()),
    ]
)
POSITIVE = "struct<positive_score: bigint, positive_id: bigint>"


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """The usable rows, each component rounded down to a whole number after scaling."""

    def convert(batch: pa.RecordBatch) -> dict:
        ids, labels, vectors = [], [], []
        for vec_id, label, vector in zip(*(batch[name] for name in ("vec_id", "label", "embedding")), strict=True):
            if not (vec_id.is_valid and label.is_valid and vector.is_valid and len(vector.values)) or vector.values.null_count:
                continue
            scaled = np.floor(vector.values.to_numpy(zero_copy_only=False).astype(np.float64) * scale)
            if np.all(np.abs(scaled) < LARGEST):
                ids.append(vec_id.as_py())
                labels.append(label.as_py())
                vectors.append(scaled.astype("<i4").tobytes())
        return {"vec_id": ids, "label": labels, "vector": vectors}

    columns = (F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    return map_batches(embeddings.select(*columns), convert, VECTOR_SCHEMA)


class PackedCandidates:
    """Vectors of one length whose components share wide numbers, several candidates in each."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.bias = int(np.abs(vectors).max(initial=0))
        self.packed: dict[int, np.ndarray] = {}

    def pack(self, bits: int, fields: int) -> np.ndarray:
        """One column for every ``fields`` candidates; the field of candidate i is i modulo ``fields``."""
        if bits not in self.packed:
            count, length = self.vectors.shape
            shifted = np.zeros((-(-count // fields) * fields, length))
            shifted[:count] = self.vectors + self.bias
            places = np.ldexp(1.0, bits * np.arange(fields))
            self.packed = {bits: np.einsum("cfd,f->dc", shifted.reshape(-1, fields, length), places)}
        return self.packed[bits]

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Exact inner products: one row for each anchor, one column for each candidate."""
        # No field's sum exceeds this, so a field of two bits more keeps sums of either sign apart.
        most = int(np.abs(anchors).sum(axis=1).max(initial=0)) * 2 * self.bias
        bits = most.bit_length() + 2
        fields = EXACT_BITS // bits
        if fields == 0:
            return anchors @ self.vectors.T
        left = np.rint(anchors.astype(np.float64) @ self.pack(bits, fields)).astype(np.int64)
        sums = np.empty((*left.shape, fields), np.int64)
        half = 1 << (bits - 1)
        for field in range(fields):
            sums[:, :, field] = ((left + half) & ((1 << bits) - 1)) - half
            left = (left - sums[:, :, field]) >> bits
        found = sums.reshape(len(anchors), -1)[:, : len(self.vectors)]
        return found - self.bias * anchors.sum(axis=1)[:, None]


def best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest allowed scores of each row; ties go to the first columns."""
    width = scores.shape[1]
    count = min(count, width)
    lowest = np.iinfo(np.int64).min
    keys = np.where(allowed, scores * width + np.arange(width - 1, -1, -1), lowest)
    columns = np.argpartition(keys, width - count, axis=1)[:, width - count :]
    rows = np.repeat(np.arange(len(scores)), count)
    columns = columns.ravel()
    real = keys[rows, columns] != lowest
    return rows[real], columns[real]


def same_label(scores, same_id, same, positives, count) -> Iterator[dict]:
    """The best partners of an anchor's own label, as its positives."""
    rows, columns = best(scores, same & ~same_id, count)
    yield {"rows": rows, "columns": columns, "positive_id": np.zeros(len(rows), np.int64), "positive_score": np.zeros(len(rows), np.int64)}


def below_positives(scores, same_id, same, positives, count) -> Iterator[dict]:
    """For each positive of an anchor, the best partners of other labels in the asked range of scores."""
    for place in range(max(map(len, positives), default=0)):
        has = np.array([len(found) > place for found in positives])
        score, partner = np.array([found[place] if len(found) > place else (0, 0) for found in positives], np.int64).T
        asked = (LEAST_PERCENT * score[:, None] <= 100 * scores) & (100 * scores <= MOST_PERCENT * score[:, None])
        rows, columns = best(scores, asked & ~same & has[:, None], count)
        yield {"rows": rows, "columns": columns, "positive_id": partner[rows], "positive_score": score[rows]}


def visit_groups(vectors: DataFrame, anchors: DataFrame, groups: int, choose: Callable, count: int) -> DataFrame:
    """Let every anchor visit every group of candidates and choose partners there.

    ``anchors`` has the columns of ``vectors`` and ``positives``.  Each group
    gives at most ``count`` partners for a choice, so the best over all groups
    are among the rows returned.
    """
    own_group = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
    candidates = vectors.select(
        own_group.alias("part"), F.lit(False).alias("visits"), "vec_id", "label", "vector",
        F.lit(None).cast(f"array<{POSITIVE}>").alias("positives"),
    )
    visitors = anchors.select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"), F.lit(True).alias("visits"),
        "vec_id", "label", "vector", "positives",
    )
    dealt = candidates.unionByName(visitors).repartitionByRange(groups, "part")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(PARTNER_SCHEMA)
        held: dict[int, list] = {}
        packed: dict[int, tuple] = {}
        part = last = None
        for batch in batches:
            waiting: dict[int, list] = {}
            for row in batch.to_pylist() + [None]:
                new_part = row is None or row["part"] != part
                for length, found in list(waiting.items()):
                    if new_part or len(found) == ANCHORS_AT_ONCE:
                        if length in held and length not in packed:
                            packed[length] = packed_group(held[length])
                        if length in packed:
                            yield from choices(found, *packed[length], choose, count, schema)
                        del waiting[length]
                if row is None:
                    break
                if new_part:
                    held, packed, part, last = {}, {}, row["part"], None
                if (row["visits"], row["vec_id"]) == last:
                    continue
                last = (row["visits"], row["vec_id"])
                (waiting if row["visits"] else held).setdefault(len(row["vector"]), []).append(row)

    return dealt.sortWithinPartitions("part", "visits", "vec_id", "label", "vector").mapInArrow(scan, PARTNER_SCHEMA)


def matrix(rows: list[dict]) -> np.ndarray:
    return np.frombuffer(b"".join(row["vector"] for row in rows), "<i4").reshape(len(rows), -1).astype(np.int64)


def packed_group(rows: list[dict]) -> tuple[PackedCandidates, np.ndarray, np.ndarray]:
    """Candidates in the order of their ids, with ids and labels."""
    return PackedCandidates(matrix(rows)), np.array([r["vec_id"] for r in rows]), np.array([r["label"] for r in rows])


def choices(anchors, candidates, ids, labels, choose, count, schema) -> Iterator[pa.RecordBatch]:
    anchor_ids = np.array([row["vec_id"] for row in anchors])
    scores = candidates.scores(matrix(anchors))
    same = np.array([row["label"] for row in anchors])[:, None] == labels
    positives = [[tuple(one.values()) for one in row["positives"] or []] for row in anchors]
    for made in choose(scores, anchor_ids[:, None] == ids, same, positives, count):
        rows, columns = made["rows"], made["columns"]
        values = [anchor_ids[rows], made["positive_id"], made["positive_score"], ids[columns], scores[rows, columns]]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in values], schema=schema)


def ranked(partners: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The first ``count`` partners for each key: highest score first, ties by smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "partner_id")
    return partners.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    embeddings: DataFrame,
    scale: int = SCALE,
    anchor_every: int = ANCHOR_EVERY,
    n_positives: int = POSITIVES,
    n_negatives: int = NEGATIVES,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    ``embeddings`` has vec_id, label and embedding.  Anchors are the rows whose
    id is divisible by ``anchor_every``.  An anchor's positives are the
    ``n_positives`` best rows of its label; the negatives for a positive are the
    ``n_negatives`` best rows of other labels that score 50 to 95 percent of it.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.
    """
    vectors = staged(whole_vectors(embeddings, scale), "whole-vectors")
    groups = max(1, -(-vectors.count() // group_rows))
    anchors = vectors.where(F.col("vec_id") % anchor_every == 0)
    unpaired = anchors.withColumn("positives", F.lit(None).cast(f"array<{POSITIVE}>"))
    found = ranked(visit_groups(vectors, unpaired, groups, same_label, n_positives), ["anchor_id"], n_positives)
    positives = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("score").alias("positive_score"), F.col("partner_id").alias("positive_id"))).alias("positives")
    )
    paired = staged(anchors.join(positives, "vec_id"), "anchors-with-positives")
    below = visit_groups(vectors, paired, groups, below_positives, n_negatives)
    return ranked(below, ["anchor_id", "positive_id"], n_negatives).select(
        "anchor_id", "positive_id", "rank", F.col("partner_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
