"""SentencePiece encoding by a unigram Viterbi search, and decoding.

Pieces lie in a double-array trie over their UTF-8 bytes.  The encoding of a
text is the sequence of pieces with the best sum of log scores; a character
that no piece covers is spelled in byte pieces.  A space becomes the marker
``▁`` at the start of the next word, and one more marker opens the text, so
decoding gives back the very text that was encoded.

Pieces never reach over a space, so each distinct word is searched once.  All
words of a batch are searched together with numpy.

Rules for odd rows: a null text encodes as an empty text, which has no pieces
and decodes to an empty text.  Repeated and null ids keep their rows.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadwatch.llm.text import CACHED_WORDS, documents, map_batches, read_table

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"
LITERAL_MARKER = MARKER.encode()
# Log score of a byte piece, below that of any other piece.
BYTE_SCORE = -25.0
UNITS_CHARS = 200_000

ENCODED_SCHEMA = T.StructType(
    [T.StructField("doc_id", T.LongType()), T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("n_ids", T.IntegerType())]
)
DECODED_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_ids", T.IntegerType()),
        T.StructField("ids", T.ArrayType(T.IntegerType())),
        T.StructField("text", T.StringType()),
    ]
)


class DoubleArrayTrie:
    """A trie in two arrays: child ``base[node] + byte`` belongs to ``node`` if ``check`` says so."""

    def __init__(self, values: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        found = [-1]
        for key, value in values.items():
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    found.append(-1)
                node = children[node][byte]
            found[node] = value
        size = 2 * len(children) + 1024
        base, check, value = [0] * size, [-1] * size, [-1] * size
        check[0], waiting = 0, [(0, 0)]
        # Where to look for room: behind the last place found for as many children.
        room = [1] * 257
        for node, at in waiting:
            value[at] = found[node]
            bytes_ = sorted(children[node])
            if not bytes_:
                continue
            start = room[len(bytes_)]
            while any(check[start + byte] != -1 for byte in bytes_):
                start += 1
                if start + 1024 > len(check):
                    base += [0] * size
                    check += [-1] * size
                    value += [-1] * size
            base[at], room[len(bytes_)] = start, start
            for byte in bytes_:
                check[start + byte] = at
                waiting.append((children[node][byte], start + byte))
        self.base, self.check, self.value = (np.array(x, np.int32) for x in (base, check, value))

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and value of every key in a byte string that ends with a byte of no key."""
        at, node, length = np.arange(len(data)), np.zeros(len(data), np.int32), 0
        found = []
        while len(at):
            after = self.base[node] + data[at + length]
            known = self.check[after] == node
            # A node without children has base 0, where only the root's own slot could match.
            known &= after > 0
            at, node, length = at[known], after[known], length + 1
            value = self.value[node]
            ends = value >= 0
            found.append((at[ends], at[ends] + length, value[ends]))
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))


class PieceCodec:
    """Encodes and decodes texts with the pieces of a SentencePiece model file.

    A unigram model brings its log scores.  A merge-ordered (BPE) model scores
    a piece by minus its rank; by Zipf's law the log score is then about minus
    the logarithm of the rank.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        scores = np.array([model.get_score(i) for i in range(size)])
        ranked = bool(np.all(scores == np.round(scores)))
        # Pieces that no merge makes have no rank; they come last.
        self.scores = -np.log(3 - np.maximum(scores, -size)) if ranked else scores
        self.bytes = np.zeros(256, np.int32)
        self.spelled: list[bytes] = []
        keys = {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                self.bytes[value] = i
                self.scores[i] = BYTE_SCORE
                self.spelled.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i):
                self.spelled.append(b"")
            else:
                self.spelled.append(piece.replace(MARKER, " ").encode())
                if MARKER not in piece[1:]:
                    keys[piece.encode()] = i
        self.trie = DoubleArrayTrie(keys)
        # A marker that stands in the text itself is spelled in bytes.
        self.literal = self.bytes[list(LITERAL_MARKER)].tobytes()
        self.known: dict[str, bytes] = {"": b""}

    def search(self, units: list[str]) -> None:
        """Find and remember the best pieces of these words, all at once."""
        spelled = [unit.encode() for unit in units]
        ends = np.cumsum([len(unit) + 1 for unit in spelled]) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        data = np.frombuffer(b"\0".join(spelled) + b"\0", np.uint8)
        begin, end, piece = self.trie.matches(data)
        inside = np.ones(len(data), bool)
        inside[ends] = False
        single = np.flatnonzero(inside)
        begin, end = np.concatenate([begin, single]), np.concatenate([end, single + 1])
        piece = np.concatenate([piece, self.bytes[data[single]]])
        step = end - np.repeat(starts, ends - starts + 1)[begin]
        order = np.lexsort((end, step))
        begin, end, piece, step = begin[order], end[order], piece[order], step[order]
        worth = self.scores[piece]
        best, back = np.zeros(len(data) + 1), np.zeros(len(data) + 1, np.int64)
        borders = np.concatenate([[0], np.flatnonzero(np.diff(step)) + 1, [len(step)]])
        for low, high in zip(borders[:-1], borders[1:], strict=True):
            total, to = best[begin[low:high]] + worth[low:high], end[low:high]
            group = np.concatenate([[0], np.flatnonzero(np.diff(to)) + 1])
            most = np.maximum.reduceat(total, group)
            width = np.diff(np.concatenate([group, [high - low]]))
            hit = np.flatnonzero(total == np.repeat(most, width))[::-1]
            back[to[hit]] = low + hit
            best[to[group]] = most
        at, word, taken, words = ends.copy(), np.arange(len(units)), [], []
        while len(word):
            left = at > starts[word]
            at, word = at[left], word[left]
            edge = back[at]
            taken.append(piece[edge])
            words.append(word)
            at = begin[edge]
        word = np.concatenate(words)[::-1]
        order = np.argsort(word, kind="stable")
        ids = np.concatenate(taken)[::-1][order].astype("<i4").tobytes()
        cuts = np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(units)))]) * 4
        for i, unit in enumerate(units):
            self.known[unit] = ids[cuts[i] : cuts[i + 1]]

    def units(self, text: str, opens: bool) -> list[str]:
        """Words with their markers; a line break is a word of its own."""
        marked = (" " + text if opens else text).replace(" ", " " + MARKER)
        return marked.replace("\n", " \n ").split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        split = [[self.units(part, i == 0) for i, part in enumerate(text.split(MARKER))] if text else [] for text in texts]
        missing = list({unit for parts in split for units in parts for unit in units if unit not in self.known})
        low, size = 0, 0
        for high, unit in enumerate(missing, 1):
            size += len(unit)
            if size >= UNITS_CHARS or high == len(missing):
                self.search(missing[low:high])
                low, size = high, 0
        known = self.known.__getitem__
        return [self.literal.join(b"".join(map(known, units)) for units in parts) for parts in split]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def piece_codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def slices(texts: pa.Array, most_chars: int = 1 << 20):
    """Start and end of runs of rows with at most about ``most_chars`` bytes of text."""
    import pyarrow.compute as pc

    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(texts):
        before = sizes[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(sizes, before + most_chars, "right")))
        yield low, min(high, len(texts))
        low = high


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """The piece ids of every document."""

    def encode(batch: pa.RecordBatch):
        codec = piece_codec(model_file)
        for low, high in slices(batch["text"]):
            encoded = codec.encode([text or "" for text in batch["text"][low:high].to_pylist()])
            counts = [len(ids) // 4 for ids in encoded]
            values = pa.array(np.frombuffer(b"".join(encoded), "<i4"))
            ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)
            yield {"doc_id": batch["doc_id"][low:high], "ids": ids, "n_ids": counts}

    return map_batches(documents(docs), encode, ENCODED_SCHEMA)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """The texts that ids stand for, beside the ids; null ids give an empty text."""

    def decode(batch: pa.RecordBatch):
        codec = piece_codec(model_file)
        for low in range(0, batch.num_rows, 200):
            part = batch.slice(low, 200)
            texts = [codec.decode(ids.values.to_numpy() if ids.is_valid else []) for ids in part["ids"]]
            yield {"doc_id": part["doc_id"], "n_ids": part["n_ids"], "ids": part["ids"], "text": texts}

    return map_batches(encoded.select("doc_id", "n_ids", "ids"), decode, DECODED_SCHEMA)


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, and the text decoded from them."""
    encoded = encode_documents(read_table(spark, folder, "documents"), model_path())
    return decode_documents(encoded, model_path())
