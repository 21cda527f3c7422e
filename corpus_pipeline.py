"""From raw documents to training ids: the stages of the corpus pipeline.

Every stage takes ``(spark, docs, folder)`` and works on what the stage before
it kept; ``folder`` holds the tables of labels and benchmark items.  All but the
last return the columns of ``documents``, whatever other columns there are.
Empty tables give empty results, and rows without an id are kept or dropped like
others by the first two stages and kept by the next two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import decontamination, line_dedup, line_quality, near_duplicates, piece_codec
from roadwatch.llm.text import read_table, staged


def held(docs: DataFrame) -> DataFrame:
    """Ids and texts, with all other columns in one struct, so that no name can clash with a result."""
    return docs.select("doc_id", "text", F.struct(*(name for name in docs.columns if name != "text")).alias("document"))


def released(changed: DataFrame, docs: DataFrame, **renewed: Column) -> DataFrame:
    """The columns of ``docs`` again, with the changed text and what is made anew."""
    renewed["text"] = F.col("text")
    return changed.select(*(renewed.get(name, F.col("document")[name]).alias(name) for name in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality field takes for good; null and empty texts are judged as empty ones."""
    field = line_quality.train_field(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    scored = line_quality.with_scores(held(docs), field, "quality_score")
    return released(scored.where(F.col("quality_score") >= line_quality.GOOD_SCORE), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier one holds; those left without a word by this go.

    Null and blank texts have no such lines and stay.
    """
    cut = line_dedup.without_repeated_lines(held(docs))
    left = cut.where((F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return released(left, docs, n_chars=F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that is alike in its runs of five words; texts without a word are in no group."""
    dropped = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; texts without a word hold none."""
    leaks = decontamination.benchmark_overlaps(docs, read_table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of every document; null and empty texts have none."""
    return piece_codec.encode_documents(docs, piece_codec.model_path())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
