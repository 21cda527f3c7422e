"""Helpers shared by the text operations: words, word hashes and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.runtime import scratch_path

# Words remembered by a worker before it starts afresh; bounds its memory.
CACHED_WORDS = 400_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def words(text: str | None) -> list[bytes]:
    """Words of a text: A-Z lower-cased, split at ASCII white space; none for null.

    ``bytes.lower`` and ``bytes.split`` know only ASCII letters and the six
    ASCII white-space characters, which is just what the rule asks for.
    """
    return text.encode().lower().split() if text else []


def ended_words(texts: pa.Array) -> pa.ListArray:
    """The :func:`words` of many texts at once, each followed by an empty word for its end."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(texts, "", " ")))


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of the runs of ``size`` words; a shorter text is one run.

    No words give no shingles.
    """
    n = len(hashes)
    if n == 0:
        return hashes
    span = min(size, n)
    mixed = np.full(n - span + 1, span, np.uint64)
    for i in range(span):
        mixed = mix(mixed + hashes[i : n - span + 1 + i])
    return np.unique(mixed)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (xor-shift and multiply)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], Iterable[dict] | dict], schema: T.StructType
) -> DataFrame:
    """Apply a function from a batch of rows to columns of new rows.

    The function returns a dict of columns (or yields several), with the names
    of ``schema``.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            made = function(batch)
            for columns in [made] if isinstance(made, dict) else made:
                yield pa.RecordBatch.from_arrays(
                    [as_arrow(columns[field.name], field.type) for field in arrow], schema=arrow
                )

    return df.mapInArrow(run, schema)


def as_arrow(values, kind: pa.DataType) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values, kind)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to shared storage and read it again.

    Cuts the lineage, so that a lost executor costs no recomputation of what
    came before.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(docs: DataFrame) -> DataFrame:
    """Only the id and text of a table of documents, whatever else it holds."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
