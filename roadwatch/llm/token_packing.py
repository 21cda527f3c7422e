"""Token ids of a corpus in bit-packed shards.

Every document is encoded, closed with an end id and stored in the fewest bits
that hold the vocabulary.  A shard is one file; its rows are blocks of whole
documents.  A block gives its place in the shard and where each document
starts, so that any span of ids can be cut out and unpacked with numpy alone.

Rules for odd rows: a null text counts as empty and keeps only its end id; a
null ``doc_id`` sorts first; documents that share an id follow each other in
the order of their texts.  An empty table gives no rows.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.text import documents, map_batches, read_table
from roadwatch.runtime import scratch_path

IDS_PER_BLOCK = 1 << 18
CACHED_WORDS = 1_000_000
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

BLOCK_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.IntegerType()),
        T.StructField("first", T.LongType()),
        T.StructField("n_ids", T.LongType()),
        T.StructField("bits", T.IntegerType()),
        T.StructField("packed", T.BinaryType()),
        T.StructField("doc_ids", T.ArrayType(T.LongType())),
        T.StructField("starts", T.ArrayType(T.LongType())),
    ]
)
DIGEST_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.IntegerType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("in_shard", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ]
)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids as a string of ``bits``-wide numbers, the highest bit first."""
    if bits % 8 == 0:
        wide = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
        return wide[:, 4 - bits // 8 :].tobytes()
    places = np.arange(bits - 1, -1, -1, dtype=np.uint32)
    return np.packbits((ids.astype(np.uint32)[:, None] >> places) & 1 != 0).tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids of a packed string from position ``start`` on."""
    first, last = start * bits, (start + count) * bits
    data = np.frombuffer(packed, np.uint8, (last + 7) // 8 - first // 8, first // 8)
    if bits % 8 == 0:
        wide = np.zeros((count, 4), np.uint8)
        wide[:, 4 - bits // 8 :] = data.reshape(count, bits // 8)
        return wide.view(">u4").ravel().astype(np.uint32)
    places = np.unpackbits(data)[first % 8 : first % 8 + count * bits].reshape(count, bits)
    return places @ (np.uint32(1) << np.arange(bits - 1, -1, -1, dtype=np.uint32))


# Letters that have one lower-case form and no combining marks, and marks that
# never join a letter run before them.
PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN_WORD = re.compile(rf"([{PLAIN_LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")


class WordEncoder(dict):
    """Encodes texts word by word, for tokenizers that drop white space.

    Such a tokenizer gives a word the same ids wherever it stands, so each
    distinct word is encoded once.  Ids are kept as little-endian 32-bit bytes.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        spell = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {code: spell(chr(code))[0][0] for code in range(0xC0, 0x100)}

    def __missing__(self, word: str) -> bytes:
        """Encode a new word.

        A run of plain letters and the marks after it are separate pieces to the
        tokenizer, and it lower-cases letters.  Such a run is one piece, so the
        tokenizer's model can encode it without another look at the text.
        """
        plain = PLAIN_WORD.fullmatch(word)
        if plain is None:
            value = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        else:
            letters, marks = plain.groups()
            core = letters.lower()
            if marks or core != word:
                value = self[core] + self[marks]
            else:
                spelled = core if core.isascii() else core.translate(self.spelling)
                value = array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()
        self[word] = value
        return value

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self) > CACHED_WORDS:
            self.clear()
        return [b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) for text in texts]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def vocabulary_bits(path: str, end_id: int = END_ID) -> int:
    from tokenizers import Tokenizer

    return max(Tokenizer.from_file(path).get_vocab_size() - 1, end_id, 1).bit_length()


def grouped(batches: Iterator[pa.RecordBatch], most_chars: int = 1 << 20):
    """Rows of the batches in lists of at most about ``most_chars`` characters."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= most_chars:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def write_token_shards(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, ids_per_block: int = IDS_PER_BLOCK
) -> None:
    """Encode documents and write their ids to ``path`` in ascending ``doc_id`` order.

    The tokenizer must drop white space and end words at it (see
    :class:`WordEncoder`).  A block ends with the document that fills it.
    """
    bits = vocabulary_bits(tokenizer_file, end_id)
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        shard, first, schema = TaskContext.get().partitionId(), 0, to_arrow_schema(BLOCK_SCHEMA)
        encoder = word_encoder(tokenizer_file)
        ids, parts, starts, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            row = {
                "shard": shard, "first": first, "n_ids": size, "bits": bits,
                "packed": pack_ids(np.frombuffer(b"".join(parts), "<u4"), bits), "doc_ids": ids, "starts": starts,
            }
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for doc_ids, texts in grouped(batches):
            for doc_id, encoded in zip(doc_ids, encoder.encode(texts), strict=True):
                ids.append(doc_id)
                starts.append(size)
                parts += [encoded, end]
                size += len(encoded) // 4 + 1
                if size >= ids_per_block:
                    yield block()
                    first += size
                    ids, parts, starts, size = [], [], [], 0
        if ids:
            yield block()

    ordered = documents(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(pack, BLOCK_SCHEMA).write.parquet(path)


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a folder of shards: where it starts, its length and checksum.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    crc32 of its ids as little-endian unsigned 32-bit numbers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)

    def digest(batch: pa.RecordBatch):
        for row in batch.to_pylist():
            ids = unpack_ids(row["packed"], row["bits"], 0, row["n_ids"]).astype("<u4")
            starts = row["starts"]
            ends = starts[1:] + [row["n_ids"]]
            yield {
                "shard": [row["shard"]] * len(starts),
                "doc_id": row["doc_ids"],
                "in_shard": [row["first"] + start for start in starts],
                "n_tokens": [end - start for start, end in zip(starts, ends, strict=True)],
                "ids_crc32": [zlib.crc32(ids[start:end].data) for start, end in zip(starts, ends, strict=True)],
            }

    # One row for each shard, however long the corpus.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    offsets = shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("offset"))
    return (
        map_batches(blocks, digest, DIGEST_SCHEMA)
        .join(offsets, "shard")
        .select("doc_id", (F.col("offset") + F.col("in_shard")).alias("start"), "n_tokens", "ids_crc32")
    )


def packed_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of every document to packed shards and describe them from there."""
    path = scratch_path(spark, "token-shards")
    write_token_shards(read_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return token_digests(spark, path)
