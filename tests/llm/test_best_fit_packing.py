"""Packed sequences hold every token once, in as few sequences as a plain best fit needs."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np

from roadwatch.llm import best_fit_packing
from roadwatch.llm.token_packing import TOKENIZER_FILE

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "Word"), (4, "Word"), (None, "no id here"), (6, "long " * 30_000)]


def one_by_one(lengths: list[int], size: int) -> int:
    """Sequences that best fit needs when it places one piece after the other."""
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [gap for gap in gaps if gap >= length]
        gap = min(fits) if fits else size
        if fits:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


def test_rounds_pack_as_tightly_as_one_piece_after_the_other():
    draw = random.Random(4)
    for size, largest, count in ((10, 10, 50), (64, 64, 500), (64, 9, 400), (100, 60, 700), (7, 7, 1)):
        lengths = [draw.randint(1, largest) for _ in range(count)] + [draw.randint(1, 3)] * (count // 3)
        placements = best_fit_packing.best_fit({n: lengths.count(n) for n in set(lengths)}, size)
        ranks, filled = defaultdict(int), defaultdict(list)
        for length in lengths:
            sequence, offset = placements.of(np.array([length]), np.array([ranks[length]]))
            filled[int(sequence[0])].append((int(offset[0]), length))
            ranks[length] += 1
        for places in filled.values():
            end = 0
            for offset, length in sorted(places):
                assert offset == end
                end += length
            assert end <= size
        assert len(filled) <= max(one_by_one(lengths, size), -(-sum(lengths) // size) + 1)


def test_every_token_of_every_document_has_a_place(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    draw = random.Random(1)
    rows = ODD + [(10 + i, "made up words " * draw.randint(0, 40)) for i in range(200)]
    found = best_fit_packing.pack_documents(docs(*rows).repartition(5), path, 64).collect()
    tokenizer, expected = Tokenizer.from_file(path), []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = np.array(ids[start : start + 64], "<u4")
            expected.append((doc_id or -1, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted((row["doc_id"] or -1, *row[1:5]) for row in found) == sorted(expected)
    sequences = defaultdict(list)
    for row in found:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(places)]
        assert ends[:-1] == [offset for offset, _ in sorted(places)] and ends[-1] <= 64
    assert len(sequences) <= one_by_one([row["length"] for row in found], 64)
    assert best_fit_packing.pack_documents(docs(*rows).limit(0), path, 64).count() == 0
