"""Document quality from a linear-chain conditional random field over its lines.

Each line is good or bad.  Its own form and that of its neighbours speak for
one or the other, and a chain over the lines ties neighbours together.  The
probability of every line being good (forward-backward marginals) is averaged
with the lines' lengths as weights, and a logistic curve turns that average
into the probability that the document is good.

The field is fitted on a bounded sample of labelled documents; every line of a
document takes its label.  Only the text is read to score a document.

Rules for odd rows: lines without a word are passed over; a null, empty or
blank text scores the share of good documents in the sample.  Repeated and null
ids keep their rows.  Without labelled documents of both kinds there is nothing
to tell apart, and every text scores the share of good ones (a half without any
label).  An empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.text import documents, map_batches, read_table

# Labelled documents that the field is fitted on, at most.
SAMPLE_DOCUMENTS = 6000
# Labelled documents with more lines than this are no part of the sample; all are scored whole.
SAMPLE_LINES = 5000
# Lines laid out at once for fitting; bounds the memory of the driver.
LINES_AT_ONCE = 50_000
GOOD_SCORE = 0.7
STEPS = 250

SYMBOLS = b"#*$%&|<>"
N_FEATURES = 9
SCORE_SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("score", T.DoubleType())])
FEATURE_SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("lines", T.BinaryType())])


def line_features(text: str) -> np.ndarray:
    """A row for each line with a word: its length, then measures of its form."""
    rows = []
    for line in text.split("\n"):
        found = line.split()
        if not found:
            continue
        n, raw = len(found), line.encode()
        size = len(line)
        rows.append(
            (
                size,
                min(1.0, (len(raw) - len(raw.translate(None, SYMBOLS))) / n),
                min(1.0, (raw.count(b"!") + raw.count(b"?")) / n),
                min(1.0, raw.count(b"|") / n),
                sum(map(str.isupper, found)) / n,
                # Eight more words keep a repeat in a short line from weighing much.
                sum(map(eq, found, found[1:])) / (n + 8),
                (n - len(set(found))) / (n + 8),
                min(size / n / 20, 3.0),
                np.log1p(n) / 5,
            )
        )
    return np.array(rows, np.float32).reshape(-1, N_FEATURES)


def with_neighbours(lines: np.ndarray) -> np.ndarray:
    """The measures of each line beside the mean of those before and after it."""
    own = lines[:, 1:]
    padded = np.concatenate([own[:1], own, own[-1:]])
    return np.concatenate([own, (padded[:-2] + padded[2:]) / 2, np.ones((len(own), 1), np.float32)], axis=1)


@dataclass(frozen=True)
class QualityField:
    """Weights of a line's measures, of the steps between lines, and the final curve."""

    weights: np.ndarray
    steps: np.ndarray
    curve: tuple[float, float]
    share_good: float

    def line_probabilities(self, lines: np.ndarray) -> np.ndarray:
        """The probability that each line is good, given all of them."""
        good = marginals((with_neighbours(lines) @ self.weights)[None], np.array([len(lines)]), self.steps)[0]
        return good[0]

    def score(self, text: str | None) -> float:
        lines = line_features(text) if text else np.zeros((0, N_FEATURES))
        if not len(lines):
            return self.share_good
        return float(self.scores(np.average(self.line_probabilities(lines), weights=lines[:, 0])))

    def scores(self, share):
        return 1 / (1 + np.exp(-(self.curve[0] * share + self.curve[1])))


def marginals(odds: np.ndarray, lengths: np.ndarray, steps: np.ndarray):
    """Forward-backward over rows of lines at once.

    ``odds`` are the log odds of each line being good, ``steps`` the log
    weights of going from bad or good to bad or good.  Gives each line's
    probability of being good and each step's joint probabilities.
    """
    count, longest = odds.shape
    weight = np.exp(steps - steps.max())
    states = np.stack([1 / (1 + np.exp(odds)), 1 / (1 + np.exp(-odds))], axis=2)
    forward, backward = np.empty_like(states), np.ones_like(states)
    forward[:, 0] = states[:, 0]
    for i in range(1, longest):
        reached = (forward[:, i - 1] @ weight) * states[:, i]
        forward[:, i] = reached / reached.sum(axis=1, keepdims=True)
    for i in range(longest - 2, -1, -1):
        reached = (backward[:, i + 1] * states[:, i + 1]) @ weight.T
        reached /= reached.sum(axis=1, keepdims=True)
        backward[:, i] = np.where((i + 1 < lengths)[:, None], reached, 1.0)
    joint = forward * backward
    good = joint[:, :, 1] / joint.sum(axis=2)
    pairs = forward[:, :-1, :, None] * weight * (backward * states)[:, 1:, None, :]
    return good, pairs / pairs.sum(axis=(2, 3), keepdims=True)


def parts_of_like_length(lengths: list[int]) -> list[slice]:
    """Cut ascending lengths into parts that take at most ``LINES_AT_ONCE`` lines when padded."""
    parts, first = [], 0
    for i, length in enumerate(lengths):
        if i > first and (i + 1 - first) * length > LINES_AT_ONCE:
            parts.append(slice(first, i))
            first = i
    return [*parts, slice(first, len(lengths))]


def fit_field(samples: list[np.ndarray], labels: np.ndarray, share_good: float) -> QualityField:
    """Fit the field by gradient ascent on the likelihood of the lines' labels."""
    order = np.argsort([len(lines) for lines in samples], kind="stable")
    groups = []
    # Documents of like length go together, so that little is padded.
    for part in parts_of_like_length([len(samples[i]) for i in order]):
        part = order[part]
        lengths = np.array([len(samples[i]) for i in part])
        inputs = np.zeros((len(part), lengths.max(), 2 * N_FEATURES - 1))
        for row, i in enumerate(part):
            inputs[row, : lengths[row]] = with_neighbours(samples[i])
        real = np.arange(lengths.max()) < lengths[:, None]
        # Each document counts once, however many lines it has.
        groups.append((part, lengths, inputs, real / lengths[:, None]))
    weights, steps = np.zeros(2 * N_FEATURES - 1), np.zeros((2, 2))
    first, second = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
    for step in range(1, STEPS + 1):
        slope = np.zeros(len(weights) + 4)
        for part, lengths, inputs, share in groups:
            good, pairs = marginals(inputs @ weights, lengths, steps)
            truth = labels[part].astype(float)
            slope[:-4] += np.einsum("dl,dlf->f", (truth[:, None] - good) * share, inputs)
            known = np.zeros((len(part), 2, 2))
            known[np.arange(len(part)), labels[part], labels[part]] = 1
            slope[-4:] += ((known[:, None] - pairs) * share[:, 1:, None, None]).sum(axis=(0, 1)).ravel()
        slope = slope / len(samples) - 1e-3 * np.concatenate([weights, steps.ravel()])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, steps = weights + move[:-4], steps + move[-4:].reshape(2, 2)
    field = QualityField(weights, steps, (1.0, 0.0), share_good)
    shares = np.array([np.average(field.line_probabilities(lines), weights=lines[:, 0]) for lines in samples])
    return QualityField(weights, steps, fit_curve(shares, labels), share_good)


def fit_curve(shares: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from a share to a label (Newton's method)."""
    inputs, curve = np.stack([shares, np.ones(len(shares))], axis=1), np.zeros(2)
    for _ in range(30):
        guess = 1 / (1 + np.exp(-inputs @ curve))
        bend = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        curve = curve + np.linalg.solve(bend, inputs.T @ (labels - guess) - 1e-2 * curve)
    return float(curve[0]), float(curve[1])


def is_held_out() -> Column:
    """Documents kept out of fitting, a quarter of them by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_field(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> QualityField:
    """Fit the field on at most ``most`` labelled documents that are not held out."""
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality").where("doc_id is not null and quality is not null")
    sample = known.where(~is_held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def measure(batch: pa.RecordBatch):
        lines = [line_features(text.as_py() or "") for text in batch["text"]]
        return {"doc_id": batch["doc_id"], "lines": [found.tobytes() if len(found) <= SAMPLE_LINES else None for found in lines]}

    # The sample has at most ``most`` rows of two numbers.
    chosen = documents(docs).join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi")
    measured = {row.doc_id: row.lines for row in map_batches(chosen, measure, FEATURE_SCHEMA).where("lines is not null").collect()}
    rows = [(np.frombuffer(measured[row.doc_id], np.float32).reshape(-1, N_FEATURES), row.quality) for row in sample.collect() if row.doc_id in measured]
    share_good = float(np.mean([quality for _, quality in rows])) if rows else 0.5
    rows = [row for row in rows if len(row[0])]
    if len({quality for _, quality in rows}) < 2:
        even = float(np.clip(share_good, 1e-9, 1 - 1e-9))
        return QualityField(np.zeros(2 * N_FEATURES - 1), np.zeros((2, 2)), (0.0, float(np.log(even / (1 - even)))), share_good)
    return fit_field([lines for lines, _ in rows], np.array([quality for _, quality in rows]), share_good)


def score_documents(docs: DataFrame, field: QualityField) -> DataFrame:
    """The probability of each document being good."""

    def score(batch: pa.RecordBatch):
        return {"doc_id": batch["doc_id"], "score": [field.score(text.as_py()) for text in batch["text"]]}

    return map_batches(documents(docs), score, SCORE_SCHEMA)


def with_scores(docs: DataFrame, field: QualityField, name: str) -> DataFrame:
    """The documents with their scores in a further column."""

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(field.score)

    return docs.withColumn(name, score("text"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, by a field fitted on the folder's labels."""
    docs = read_table(spark, folder, "documents")
    scored = score_documents(docs, train_field(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
