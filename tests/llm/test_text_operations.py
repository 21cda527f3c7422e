"""The text operations against plain versions of their rules, with odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import textwrap
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadwatch.llm import (
    context_mixing,
    decontamination,
    license_scan,
    line_dedup,
    line_quality,
    near_duplicates,
    page_text,
    piece_codec,
    rule_ledger,
    token_packing,
)
from roadwatch.llm.text import ended_words, words

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "Word"), (4, "Word"), (None, "no id here"), (5, "é ▁ 日本 \x00 🎉\n\n x"), (6, "long " * 30_000)]


def line_hashes(hashes, block: line_dedup.LineBlock, edits: int) -> set[int]:
    """What the second line of a block gives."""
    return {int(value) for rows, found in hashes(block, edits) for value in found[rows == 1]}


def prose(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(count))


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 24, 32])
def test_packed_ids_come_back_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64).astype(np.uint32)
    packed = token_packing.pack_ids(ids, bits)
    assert len(packed) == (1001 * bits + 7) // 8
    for start, count in ((0, 1001), (3, 500), (1000, 1), (17, 0)):
        assert np.array_equal(token_packing.unpack_ids(packed, bits, start, count), ids[start : start + count])


def test_token_shards_hold_what_the_tokenizer_gives(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_packing.TOKENIZER_FILE)
    rows = [*ODD, (9, "Don't STOP, it's 3.14! <|endoftext|> ΑΣ Σ"), (8, prose(1, 50))]
    token_packing.write_token_shards(docs(*rows), str(tmp_path / "shards"), path, ids_per_block=100)
    found = token_packing.token_digests(spark, str(tmp_path / "shards")).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    expected = []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(row) for row in found] == expected


def test_edit_distance_and_segments_agree_with_the_plain_distance():
    def distance(a, b):
        last = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
            last = row
        return last[-1]

    draw = random.Random(5)
    for _ in range(3000):
        a, b = ("".join(draw.choice("ab") for _ in range(draw.randint(4, 9))) for _ in range(2))
        for edits in (1, 2, 3):
            near = distance(a, b) <= edits
            assert line_dedup.within_edits(a, b, edits) == near
            if near:
                short, long = sorted((a, b), key=len)
                # The lines before and after must not change what is found for the one between.
                short, long = (line_dedup.LineBlock(["before", line, "after it"]) for line in (short, long))
                assert line_hashes(line_dedup.own_segments, short, edits) & line_hashes(line_dedup.probed_segments, long, edits)
                assert int(short.pair_sketches()[1] ^ long.pair_sketches()[1]).bit_count() <= 4 * edits


def test_lines_of_other_words_are_told_apart_without_their_order(monkeypatch):
    rng, within_edits, compared = random.Random(3), line_dedup.within_edits, []
    monkeypatch.setattr(line_dedup, "within_edits", lambda *found: compared.append(found) or within_edits(*found))
    for _ in range(300):
        a = [rng.choice("abcdefgh") for _ in range(rng.randrange(8, 45))]
        b = list(a)
        for _ in range(rng.randrange(7)):
            at = rng.randrange(len(b))
            b[at : at + 1] = rng.choice(([], ["x"], [b[at], "a"]))
        assert line_dedup.within_word_edits(" ".join(a), " ".join(b)) == within_edits(a, b, min(len(a), len(b)) // line_dedup.WORDS_PER_EDIT)
    compared.clear()
    assert not line_dedup.within_word_edits("one " * 30, "two " * 30)
    assert not compared


def test_only_the_first_of_like_lines_stays(docs):
    line = "This line stands in every document."
    rows = [(3, f"c\n{line}\nown words of the third one"), (1, f"{line}\n{line}\na"), (2, line.replace("every", "evry") + "\nb"), *ODD[:3]]
    found = {row.doc_id: (row.text, row.n_lines_removed) for row in line_dedup.without_repeated_lines(docs(*rows[:3])).collect()}
    assert found == {1: (f"{line}\na", 1), 2: ("b", 1), 3: ("c\nown words of the third one", 1)}
    odd = line_dedup.without_repeated_lines(docs(*ODD))
    assert Counter((row.doc_id, row.text) for row in odd.collect()) == Counter(ODD)
    assert odd.columns == ["doc_id", "text", "lang", "score", "n_lines_removed"]


def test_long_lines_with_a_few_exchanged_words_repeat(docs):
    rows, expected = [], {}
    for n_words in (10, 19, 20, 23, 39, 44, 60, 101, 400):
        base = prose(n_words, n_words).split()
        for edits in (n_words // 10, n_words // 10 + 1):
            draw = random.Random(edits)
            first = [f"{edits}{word}" for word in base]
            changed = list(first)
            for count, at in enumerate(sorted(draw.sample(range(n_words), edits), reverse=True)):
                # Exchanged words, but one put in where there are several edits.
                changed[at : at + (count != 1)] = ["exchanged"]
            rows += [(len(rows), " ".join(first)), (len(rows) + 1, " ".join(changed))]
            expected |= {len(rows) - 2: 0, len(rows) - 1: int(edits == n_words // 10)}
    unspaced = "".join(chr(0x4E00 + 7 * i) for i in range(60))
    rows += [(100, unspaced), (101, unspaced.replace(unspaced[20:24], "一二三四"))]
    found = {row.doc_id: row.n_lines_removed for row in line_dedup.without_repeated_lines(docs(*rows)).collect()}
    assert found == expected | {100: 0, 101: 1}


def test_lines_unlike_the_first_of_their_group_meet_the_others(docs):
    passage = prose(1, 12)
    second = f"{prose(3, 12)} {passage} {prose(4, 12)}"
    rows = [(1, f"{prose(5, 12)} {passage} {prose(6, 12)}"), (2, second), (3, second.replace(second.split()[0], "exchanged", 1).replace(second.split()[30], "too"))]
    found = {row.doc_id: row.n_lines_removed for row in line_dedup.without_repeated_lines(docs(*rows)).collect()}
    assert found == {1: 0, 2: 0, 3: 1}


def test_unlike_lines_take_one_row_each(docs, monkeypatch):
    sizes, staged = [], line_dedup.staged

    def counted(df, purpose):
        table = staged(df, purpose)
        sizes.append(table.count())
        return table

    monkeypatch.setattr(line_dedup, "staged", counted)
    line_dedup.without_repeated_lines(docs(*((i, prose(i, 200)) for i in range(8)))).collect()
    assert max(sizes) == 8


def test_documents_that_lose_no_line_stay_where_they_are(docs):
    plan = line_dedup.without_repeated_lines(docs(*((i, prose(i, 50)) for i in range(8))))._jdf.queryExecution().executedPlan().toString()
    untouched = plan[plan.index("LeftAnti") :]
    assert "Exchange" not in untouched[: untouched.index("BroadcastExchange")]


def test_word_hashes_follow_the_words_of_a_line():
    lines = ["one two  one", "\ttwo\u00a0one\x1c", "\u4e00two\u4e01\u3000 one\u4e00", " ", "one"]
    hashes, n_words = line_dedup.LineBlock(lines).words()
    words = [word for line in lines for word in line_dedup.line_words(line)]
    assert list(n_words) == [len(line_dedup.line_words(line)) for line in lines]
    assert len(set(zip(words, hashes.tolist(), strict=True))) == len(set(words)) == len(set(hashes.tolist()))


def test_components_equal_those_of_all_pairs(docs):
    draw, rows = random.Random(2), []
    for base in range(4):
        words = prose(base, 60).split()
        for _ in range(25):
            changed = [w if draw.random() > 0.06 else prose(draw.random(), 1) for w in words]
            rows.append((len(rows) * 3 % 100, " ".join(changed)))
    rows += [(200 + i, text) for i, text in enumerate(["", None, "One", "one ", "two words", "Two  words"])]
    sets = {i: set(pairwise((text or "").lower().split())) or set((text or "").lower().split()) for i, text in rows}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and component[b] < component[a]:
                    component[a], changed = component[b], True
    found = near_duplicates.near_duplicates(docs(*rows), shingle_words=2).collect()
    assert {row.doc_id: row.component_id for row in found} == component
    assert {row.doc_id: row.n_shingles for row in found} == {i: len(s) for i, s in sets.items()}


@pytest.mark.parametrize("size", [2, 7])
def test_all_documents_of_a_band_that_no_link_joins_meet(spark, monkeypatch, size):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 2)
    sketch = near_duplicates.odd_sketch(np.arange(50, dtype=np.uint64))
    signed = spark.createDataFrame([(i, 50, bytearray(sketch)) for i in range(size)], "doc_id long, n_shingles long, sketch binary")
    banded = spark.createDataFrame([(i, 1) for i in range(size)], "doc_id long, band long")
    pivots = spark.createDataFrame([(1, size, 0)], "band long, size long, pivot long")
    linked = spark.createDataFrame([], "id long, component long")
    found = near_duplicates.left_apart(banded, pivots, linked, signed, 80, 64).collect()
    assert {(row.a, row.b) for row in found} == {(a, b) for a, b in combinations(range(size), 2)}


def test_near_duplicates_of_odd_rows(docs):
    found = near_duplicates.near_duplicates(docs(*ODD)).collect()
    assert Counter((row.doc_id, row.component_id, row.kept) for row in found) == Counter((i, i, True) for i, _ in ODD)
    assert near_duplicates.near_duplicates(docs()).count() == 0


def test_benchmark_passages_with_exchanged_words(spark, docs):
    item, short = prose(10, 30), prose(11, 6)
    exchanged = " ".join("other" if i in (7, 19) else word for i, word in enumerate(item.split()))
    rows = [(7, f"{prose(1, 40)} {exchanged} {prose(2, 9)}"), (8, prose(3, 500)), (9, f"x {short} y"), *ODD]
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, short), (5, item)], "item_id int, text string")
    for size in (1 << 20, 100):
        found = decontamination.benchmark_overlaps(docs(*rows), items, block_chars=size).collect()
        assert {(row.doc_id, row.item_id, row.n_words, row.n_equal) for row in found} == {(7, 1, 30, 28), (7, 5, 30, 28), (9, 4, 6, 6)}


def test_a_passage_is_found_wherever_a_fifth_of_its_words_was_exchanged():
    around = [f"around{i}".encode() for i in range(20)]
    for n_words in (9, 10, 13, 15, 16):
        item = prose(n_words, n_words)
        index = decontamination.SeedIndex([(1, item)])
        for places in combinations(range(n_words), n_words // 5):
            text = [b"exchanged" if i in places else word.encode() for i, word in enumerate(item.split())]
            found = index.overlaps(decontamination.WordHashes().of([*around, *text, *around]))
            assert [(one[1], one[2], one[3]) for one in found] == [(20, n_words, n_words - len(places))]


def test_ledger_measures_and_policies(docs):
    text = "a b c d e f g h " * 3 + "# tail\nsame\nsame"
    row = rule_ledger.rule_ledger(docs((1, text))).first()
    assert (row.n_words, row.n_repeat_words, row.n_symbols, row.n_dup_lines) == (28, 24, 1, 1)
    assert rule_ledger.rule_ledger(docs(*ODD)).count() == len(ODD)
    ledger = rule_ledger.rule_ledger(docs((1, text), (2, None), (3, prose(1, 40))))
    counts = {r.rule: (r.n_failed, r.n_failed_alone) for r in rule_ledger.ablations(ledger, rule_ledger.BASE_POLICY).collect()}
    assert counts == {"too_few_words": (1, 1), "repeated_windows": (1, 1)}


def test_pieces_round_trip(docs):
    path = piece_codec.model_path()
    encoded = piece_codec.encode_documents(docs(*ODD), path)
    found = piece_codec.decode_documents(encoded, path).collect()
    assert Counter((row.doc_id, row.text) for row in found) == Counter((i, text or "") for i, text in ODD)


def test_quality_tells_shouting_from_prose(docs, spark):
    rows = [(i, prose(i, 40) if i % 3 else (prose(i, 40).upper() + "!! ### ") * 2) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    field = line_quality.train_field(docs(*rows), labels)
    scored = line_quality.score_documents(docs(*rows), field).where(line_quality.is_held_out()).collect()
    assert scored
    assert all((row.score >= line_quality.GOOD_SCORE) == (row.doc_id % 3 > 0) for row in scored)
    assert all(0 <= row.score <= 1 for row in line_quality.score_documents(docs(*ODD), field).collect())


def test_single_word_scores_are_exact_and_mixing_beats_them(docs):
    rows = [(i, "\n".join(prose(i % 40 * 100 + k, 12) for k in range(3))) for i in range(200)] + ODD[:3]
    found = context_mixing.score_documents(docs(*rows), context_mixing.is_held_out()).collect()
    split = [(i, [*(text or "").lower().split(), ""]) for i, text in rows]
    counts = Counter(w for i, words in split if zlib.crc32(str(i).encode()) % 7 != 2 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted((i, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)) for i, words in split)
    got = sorted((row.doc_id, row.base_score) for row in found)
    assert [i for i, _ in got] == [i for i, _ in expected]
    assert np.allclose([s for _, s in got], [s for _, s in expected])
    held_out = [row for row in found if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_word_order_counts_and_batches_do_not(docs, spark):
    known = [prose(seed, 60) for seed in range(20)]
    held_out = [i for i in range(400) if zlib.crc32(str(i).encode()) % 7 == 2][:40]
    rows = [(i, known[i % 20]) for i in range(400) if i not in held_out]
    for k, i in enumerate(held_out):
        text = known[k // 2].split()
        if k % 2:
            random.Random(k).shuffle(text)
        rows.append((i, " ".join(text)))
    rows += [(1000, None), (None, "no id"), (1001, "long " * 30_000)]

    def scores():
        return {row.doc_id: row.score for row in context_mixing.score_documents(docs(*rows), context_mixing.is_held_out()).collect()}

    found = scores()
    assert all(found[plain] > found[shuffled] / 4 for plain, shuffled in zip(held_out[::2], held_out[1::2], strict=True))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        again = scores()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert again.keys() == found.keys()
    assert all(math.isclose(again[i], found[i], rel_tol=1e-6) for i in found)


def test_more_training_text_does_not_switch_how_words_are_scored(docs):
    """A little more text of another kind leaves the score of a text nearly as it is."""
    held_out = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 7 == 2)
    trained = [i for i in range(100) if zlib.crc32(str(i).encode()) % 7 != 2]
    known = prose(5, 200).split()
    mixed = random.Random(1).sample(known, len(known))
    scores = []
    for n in (2_090_000, 2_100_000):
        rows = [(trained[0], " ".join(known)), (trained[1], " ".join(reversed(known))), (trained[2], "long " * n), (held_out, " ".join(mixed))]
        found = context_mixing.score_documents(docs(*rows), context_mixing.is_held_out())
        scores.append(found.where("held_out").first().score)
    assert math.isclose(*scores, rel_tol=0.01)


def test_predictors_count_what_followed_without_the_word_itself(docs, spark):
    texts = ["a b a b a a", "b a b"]
    code = context_mixing.Code([b"a", b"b", b""], np.array([5, 4, 2]), 11)
    share = spark.sparkContext.broadcast
    table = context_mixing.train_predictors(docs(*enumerate(texts)), share(code))
    _, number, contexts = code.read([[*text.encode().split(), b""] for text in texts], context_mixing.WordHashes())
    _, outcome, slots = code.decisions(number, contexts)
    for slot in slots[1:]:
        seen = context_mixing.Followers(slot.astype(np.uint64), outcome.astype(np.uint32), np.ones(len(slot), bool))
        expected = context_mixing.levels(np.where(outcome == 1, seen.times, seen.total - seen.times), seen.total)
        own = (1 + outcome) * context_mixing.LEVEL_BITS
        assert (table[slot] >> own & ((1 << context_mixing.LEVEL_BITS) - 1)).tolist() == expected.tolist()


def test_few_words_make_few_tables_however_they_are_dealt_out(docs, spark):
    """Each task hands on a whole table, so many small files must not take one each."""
    many = docs(*((i, prose(i, 20)) for i in range(60))).repartition(60)
    plan = context_mixing.in_tasks(many, 1200)
    assert plan.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert plan.count() == 60


def test_words_of_many_texts_are_those_of_each():
    texts = ["Some  WORDS\x0b here\n", None, "", " \t ", "ÀB\u00a0c\x1fd e", "x"]
    assert ended_words(pa.array(texts)).to_pylist() == [[*(word.decode() for word in words(text)), ""] for text in texts]


def test_followers_leave_out_the_word_itself():
    context, word = np.array([1, 1, 1, 1, 2], np.uint64), np.array([5, 5, 6, 7, 5], np.uint32)
    seen = context_mixing.Followers(context, word, np.array([True, True, True, False, True]))
    assert seen.total.tolist() == [2, 2, 2, 3, 0]
    assert seen.times.tolist() == [1, 1, 0, 0, 0]
    assert seen.different.tolist() == [2, 2, 1, 2, 0]


def test_licenses_are_told_apart(docs):
    rows = [(1, "Text.\nLicensed under CC BY-NC 4.0.\nMore"), (2, "Released under the MIT License."), (3, "A license to thrill."), *ODD]
    found = {row.doc_id: (row.license, row.start) for row in license_scan.scan_licenses(docs(*rows)).collect()}
    assert found == {1: ("CC-BY-NC-4.0", 6), 2: ("MIT", 0), 3: (None, 0)}


def test_wrapped_license_texts_are_recognised_in_full():
    for name, wordings in license_scan.FULL_WORDINGS.items():
        for wording in wordings:
            for prefix in ("", " * "):
                text = f"Some program.\n\n{textwrap.indent(textwrap.fill(wording, 76), prefix)}\n\nOther text."
                (start, block), = license_scan.notice_blocks(text)
                assert license_scan.license_of(block)[::2] == (name, []), (name, block)
    clauses = "\n\n".join(f"{i}. {part}" for i, part in enumerate(license_scan.BSD_OPENING.split(": ")[1].split(". ")[:2], 1))
    text = f"{license_scan.BSD_OPENING.split(': ')[0]}:\n\n{clauses}.\n\n3. {license_scan.BSD_NAMES}\n\n{license_scan.BSD_DISCLAIMER}"
    assert [license_scan.license_of(block)[0] for _, block in license_scan.notice_blocks(text)] == ["BSD-3-Clause"]
    two = "Licensed under CC BY 4.0.\nLicensed under the MIT License."
    assert [license_scan.license_of(block)[0] for _, block in license_scan.notice_blocks(two)] == ["CC-BY-4.0", "MIT"]


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav><div class='cookie-notice'>We use cookies</div>"
        "<div id=content><h1>A &amp; B</h1><p>First, long <b>paragraph</b>,\n with   commas, and more.<p>Second<br>one, too.</div>"
        "<div class=comments><p>Nice, really, nice, post, thanks!</p></div><script>if (a < b) '<p>no</p>'</script><footer>Foot"
    )
    assert page_text.main_text(page) == "A & B\n\nFirst, long paragraph, with commas, and more.\n\nSecond one, too."
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (None, "u", page)], "page_id long, url string, html string")
    assert {row.page_id: row.n_chars for row in page_text.extract_pages(pages).collect()} == {1: 0, 2: 0, None: 70}


def test_long_articles_keep_their_short_sections():
    paragraphs = [f"Paragraph {i}, with commas, and more, {prose(i, 60)}" for i in range(15)]
    sections = [["A short opening."], paragraphs, ["A short end."]]
    for tag in ("article", "main"):
        body = "".join(f"<section>{''.join(f'<p>{text}</p>' for text in section)}</section>" for section in sections)
        page = f"<body><div><p>Outside</p></div><{tag}>{body}<aside><p>Beside it</p></aside></{tag}></body>"
        assert page_text.main_text(page) == "\n\n".join(text for section in sections for text in section)


TEXT = "".join(f"<p>Paragraph {i}, with commas, and more of it, {prose(i, 30)}</p>" for i in range(4))


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="site has-sidebar"><ul class="sidebar-left"><li>Beside</ul><article>{TEXT}</article></div>',
        f'<form action="/"><nav><a href="/">Home</a></nav><div>{TEXT}</div><div class="search-form"><a href="/">Go</a></div></form>',
        f'<div class="content ad-free">{TEXT}</div><div class="ad">Buy this</div>',
        f'<main>{TEXT[: TEXT.index("</p>") + 4]}<section id="social-policy">{TEXT[TEXT.index("</p>") + 4 :]}</section></main>',
        f'<div id="text">{TEXT}</div><article class="comment">{"<p>A reader says, at length, and with commas</p>" * 9}</article>',
        f'<div class="main-banner">{TEXT}</div>',
        f'<article>{TEXT}<div class="post-comments"><p>First, and best</p></div><form><p>Write to us</p></form></article>',
        f'<article>{TEXT}</article>' + "<div>" * 8000 + "</section>" * 8000,
    ],
)
def test_common_layouts_keep_the_article_alone(page):
    assert page_text.main_text(f"<html><body>{page}</body></html>") == "\n\n".join(re.findall("<p>(.*?)</p>", TEXT))


def test_a_container_keeps_its_short_sections():
    sections = "<section><p>A short opening.</p></section>", f"<section>{TEXT}</section>", "<section><p>A short end.</p></section>"
    page = f'<body><div><a href="/">Menu</a></div><div>{"".join(sections)}</div></body>'
    assert page_text.main_text(page) == "\n\n".join(re.findall("<p>(.*?)</p>", "".join(sections)))


def test_quality_without_two_kinds_of_labels(spark, docs):
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    rows = [(i, f"Some line {i}.\n" * (30_000 if i == 3 else 2)) for i in range(20)]
    for known, share in ((labels, 1.0), (labels.limit(0), 0.5)):
        scored = line_quality.score_documents(docs(*rows), line_quality.train_field(docs(*rows), known)).collect()
        assert len(scored) == 20 and all(math.isclose(row.score, share, abs_tol=1e-6) for row in scored)
    mixed = labels.withColumn("quality", F.col("doc_id").cast("int") % 2)
    assert line_quality.train_field(docs(*rows), mixed).share_good < 1
    nothing = docs(*rows).limit(0)
    assert line_quality.score_documents(nothing, line_quality.train_field(nothing, labels.limit(0))).count() == 0


def test_empty_tables(docs):
    empty = docs().where(F.lit(True))
    assert line_dedup.without_repeated_lines(empty).count() == 0
    assert license_scan.scan_licenses(empty).count() == 0
    assert context_mixing.score_documents(empty, context_mixing.is_held_out()).count() == 0
