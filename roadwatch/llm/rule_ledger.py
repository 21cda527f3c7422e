"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  Its measurement is kept and its
failure is one bit of a mask, so a policy (a named, versioned set of rules) is
a bit test on the stored ledger, and an ablation (what would be kept without
one rule) is a count over masks, with no text read again.

Everything is built-in SQL functions on single rows: nothing is shuffled.  A
word is a run of characters other than ASCII white space.

Rules for odd rows: a null or blank text has no words, so all measurements are
0 and the rules on length fail.  Repeated and null ids are kept as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.text import documents, read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8


@dataclass(frozen=True)
class Rule:
    """A named test of a document's measurements; true means that it fails."""

    name: str
    fails: Callable[[], Column]


@dataclass(frozen=True)
class Policy:
    """The rules that a version of a policy applies; failing one rejects."""

    version: str
    rules: tuple[str, ...]


def percent_above(part: str, whole: str, percent: int) -> Column:
    return 100 * F.col(part) > percent * F.col(whole)


# The position of a rule is its bit, so new rules go to the end.
RULES = (
    Rule("too_few_words", lambda: F.col("n_words") < 20),
    Rule("repeated_windows", lambda: percent_above("n_repeat_words", "n_words", 30)),
    Rule("many_symbols", lambda: percent_above("n_symbols", "n_words", 10)),
    Rule("repeated_lines", lambda: percent_above("n_dup_lines", "n_lines", 30)),
    Rule("long_words", lambda: F.col("word_chars") > 20 * F.col("n_words")),
    Rule("shouted_words", lambda: percent_above("n_shouted", "n_words", 30)),
)
BASE_POLICY = Policy("base-1", ("too_few_words", "repeated_windows"))
# Repeated lines are common in good pages too; line deduplication removes them.
STRICT_POLICY = Policy("prose-1", tuple(rule.name for rule in RULES if rule.name != "repeated_lines"))


def rule_mask(names: Sequence[str]) -> int:
    """The bits of the named rules."""
    bits = {rule.name: 1 << i for i, rule in enumerate(RULES)}
    return sum(bits[name] for name in set(names))


def repeated_window_words(words: Column, n_words: Column) -> Column:
    """Words that stand in a window of eight words found twice or more in the text.

    Equal windows are neighbours once (hash, position) pairs are sorted; each
    repeated window then covers the words up to the next one, eight at most.
    """
    hashes = F.transform(
        F.sequence(F.lit(1), n_words - (WINDOW_WORDS - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS))
    )

    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(pairs: Column) -> Column:
            starts = F.filter(
                pairs,
                lambda pair, k: (pair["h"] == F.get(pairs, k - 1)["h"]) | (pair["h"] == F.get(pairs, k + 1)["h"]),
            )
            return F.array_sort(F.transform(starts, lambda pair: pair["i"]))

        def union(starts: Column) -> Column:
            return F.aggregate(
                F.transform(
                    starts, lambda p, k: F.least(F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))
                ),
                F.lit(0),
                lambda total, width: total + width,
            )

        return bound(bound(ordered, repeated), union)

    def when_any(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0)

    return F.when(n_words >= WINDOW_WORDS, bound(hashes, when_any)).otherwise(0)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def without_symbols(text: Column) -> Column:
    for symbol in SYMBOLS:
        text = F.replace(text, F.lit(symbol), F.lit(""))
    return text


def measure(docs: DataFrame) -> DataFrame:
    """The measurements that the rules read, one row per document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = documents(docs).select(
        "doc_id",
        text.alias("text"),
        F.filter(F.split(text, WHITE_SPACE), lambda word: word != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    counted = split.withColumns({"n_words": F.size("words"), "joined": F.array_join("words", "")})
    return counted.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.char_length("joined").cast("long").alias("word_chars"),
        (F.char_length("joined") - F.char_length(without_symbols(F.col("joined")))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words"), F.col("n_words")).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda word: (word == F.upper(word)) & (word != F.lower(word)) & (F.char_length(word) > 1)))
        .cast("long")
        .alias("n_shouted"),
    )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Measurements and the mask of failed rules of every document.

    Write the ledger before filtering it: a filter on the lazy result makes
    Spark compute the measurements twice.
    """
    mask = F.lit(0)
    for i, rule in enumerate(RULES):
        mask = mask + F.when(rule.fails(), 1 << i).otherwise(0)
    return measure(docs).withColumn("failed_rules", mask.cast("long"))


def fails(policy: Policy, mask: str = "failed_rules") -> Column:
    """Whether a policy rejects the document with this mask of failed rules."""
    return F.col(mask).bitwiseAND(F.lit(rule_mask(policy.rules))) != 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For every rule of a policy: documents failing it, and those that fail it alone.

    The latter would be kept if the rule were dropped.  Also gives the bits
    that any document fails, so unused rules show.
    """
    policy_mask = rule_mask(policy.rules)
    masks = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy_mask)).alias("mask")).count()
    rows = [(name, rule_mask([name])) for name in policy.rules]
    per_rule = masks.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(b).cast("long").alias("bit")) for n, b in rows])), "mask", "count"
    )
    hit = F.col("mask").bitwiseAND(F.col("bit")) != 0
    return per_rule.groupBy("rule").agg(
        F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("mask") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"),
        F.bit_or("mask").alias("failed_by_any"),
    )


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of every document with the verdicts of the base and the full policy."""
    ledger = rule_ledger(read_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails(BASE_POLICY).alias("base_failed"),
        (~fails(STRICT_POLICY)).alias("kept"),
        "n_lines", "n_shouted", "failed_rules",
    )
