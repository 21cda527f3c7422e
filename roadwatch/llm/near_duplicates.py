"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its runs of words (shingles).  Two documents are
linked when their sets share a given part of their union, and a component is
all that links reach.

* MinHash bands propose pairs: sets that are alike agree in some band.
* An odd sketch folds a document's MinHash sample into a bitmap of parities.
  The ones in the XOR of two sketches count the differences, closely where
  few differ, so they sort out nearly every pair below the limit.
* What remains is confirmed on the full sets.

Groups of thousands are not compared pair by pair.  Documents with equal sets
count once.  In each band every document is first compared with one pivot;
then only documents that the confirmed links have left apart are compared with
the rest of their band, in blocks and on sketches alone.  Of the pairs found
there a spanning forest is confirmed first; where that leaves documents apart,
more forests follow, until no pair is held back.

Rules for odd rows: null, empty and blank texts have no shingles and are linked
with nothing.  Rows that share a ``doc_id`` are one document, linked by any of
their texts.  A null ``doc_id`` is linked with nothing and kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.components import connected_components
from roadwatch.llm.text import WordHashes, documents, map_batches, mix, read_table, shingle_hashes, staged, words

BANDS, BAND_ROWS = 32, 5
# Hashes in a sample: sets up to this size are sampled whole.
SAMPLE_HASHES = 2048
SKETCH_BITS = 1024
BLOCK_DOCUMENTS = 500
# Slots for the ids whose texts are needed; bounds the table sent to all executors.
ID_SLOTS = 1 << 20

SIGNATURE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_key", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
        T.StructField("sketch", T.BinaryType()),
    ]
)
PAIR_SCHEMA = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])

FACTORS = (mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a set of shingles."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(short), 1024):
        np.minimum(least, np.multiply.outer(FACTORS, short[start : start + 1024]).min(axis=1), out=least)
    return least


def band_hashes(least: np.ndarray) -> np.ndarray:
    rows = least.astype(np.uint64).reshape(BANDS, BAND_ROWS)
    total = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_ROWS):
        total = mix(total + rows[:, i])
    return total.view(np.int64)


def odd_sketch(shingles: np.ndarray) -> bytes:
    """Parities of how many sampled hashes fall on each bit.

    The sample is the smallest hashes of the set, all of them if there are few.
    """
    sample = shingles[:SAMPLE_HASHES] % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(sample.astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def most_differences(n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """Differing bits that sketches of linked sets of these sizes can have.

    A set pair that shares p of its union differs in (1-p)/(1+p) of the sum of
    the sizes.  Bits never show more differences than there are; only where a
    set was sampled is chance allowed for, with six standard deviations.
    """
    total = np.minimum(n_a, SAMPLE_HASHES) + np.minimum(n_b, SAMPLE_HASHES)
    most = total * (100 - percent) / (100 + percent)
    sampled = np.maximum(n_a, n_b) > SAMPLE_HASHES
    return most + np.where(sampled, 6 * np.sqrt(most), 0)


def sizes_fit(n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * np.minimum(n_a, n_b) >= percent * np.maximum(n_a, n_b)


def sketches(column: pa.Array) -> np.ndarray:
    """Sketches of a batch as rows of 64-bit words."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Size, key, bands and sketch of each document's set; null where it is empty."""

    known = WordHashes()

    def sign(batch: pa.RecordBatch):
        rows = {field.name: [] for field in SIGNATURE_SCHEMA}
        rows["doc_id"] = batch["doc_id"]
        for text in batch["text"]:
            shingles = shingle_hashes(known.of(words(text.as_py())), shingle_words)
            some = len(shingles) > 0
            rows["n_shingles"].append(len(shingles))
            rows["set_key"].append(xxhash.xxh3_128_digest(shingles.tobytes()) if some else None)
            rows["bands"].append(band_hashes(minima(shingles)) if some else None)
            rows["sketch"].append(odd_sketch(shingles) if some else None)
        return rows

    return map_batches(documents(docs), sign, SIGNATURE_SCHEMA)


def like_sketches(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches allow a link, with the bits that differ."""
    side = signed.select("doc_id", "n_shingles", "sketch")
    for name in ("a", "b"):
        pairs = pairs.join(side.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}")), name)

    def compare(batch: pa.RecordBatch):
        n_a, n_b = (batch[name].to_numpy() for name in ("n_a", "n_b"))
        differing = np.bitwise_count(sketches(batch["sketch_a"]) ^ sketches(batch["sketch_b"])).sum(axis=1)
        near = (differing <= most_differences(n_a, n_b, percent)) & sizes_fit(n_a, n_b, percent)
        return {"a": batch["a"].filter(pa.array(near)), "b": batch["b"].filter(pa.array(near)), "differing": differing[near].astype(np.int32)}

    return map_batches(pairs, compare, T.StructType([*PAIR_SCHEMA, T.StructField("differing", T.IntegerType())]))


def confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full sets share the required part of their union."""
    pairs = staged(pairs.select("a", "b").distinct(), "pairs")
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS))
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select(F.col("b")))
    # At most ID_SLOTS numbers; they keep most other texts out of the shuffle.
    slots = F.broadcast(ids.select(slot.alias("slot")).distinct())
    texts = documents(docs).withColumn("slot", slot).join(slots, "slot", "left_semi").select("doc_id", "text")
    for name in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}")), name)
    known = WordHashes()

    def check(batch: pa.RecordBatch):
        linked, last, sets = [], [None, None], [None, None]
        for pair in zip(batch["text_a"], batch["text_b"], strict=True):
            for side in (0, 1):
                text = pair[side].as_py()
                if text != last[side]:
                    last[side], sets[side] = text, shingle_hashes(known.of(words(text)), shingle_words)
            common = len(np.intersect1d(*sets, assume_unique=True))
            linked.append(common > 0 and 100 * common >= percent * (len(sets[0]) + len(sets[1]) - common))
        keep = pa.array(linked)
        return {"a": batch["a"].filter(keep), "b": batch["b"].filter(keep)}

    return staged(map_batches(pairs, check, PAIR_SCHEMA).distinct(), "confirmed")


class Forests:
    """Spanning forests of pairs: a pair goes to the first forest that it joins anew."""

    def __init__(self, count: int):
        self.above: list[dict[int, int]] = [{} for _ in range(count)]

    def takes(self, a: int, b: int) -> bool:
        for above in self.above:
            roots = []
            for node in (a, b):
                while (over := above.get(node, node)) != node:
                    above[node] = above.get(over, over)
                    node = over
                roots.append(node)
            if roots[0] != roots[1]:
                above[roots[0]] = roots[1]
                return True
        return False


def left_apart(
    banded: DataFrame, pivots: DataFrame, components: DataFrame, signed: DataFrame, percent: int, forests: int
) -> DataFrame:
    """Pairs of a band that no link has joined yet and whose sketches allow one.

    Documents outside the pivot's component meet all others of their band, a block
    of these and a block of those at a time.  Pairs that fit in this many spanning forests of components are
    given out, the most alike first; a row of nulls says that more were found.
    """
    component = components.select(F.col("id").alias("doc_id"), "component")
    members = (
        banded.join(pivots, "band")
        .join(component, "doc_id", "left")
        .select("band", "doc_id", "size", "pivot", F.coalesce("component", "doc_id").alias("component"))
        .join(component.select(F.col("doc_id").alias("pivot"), F.col("component").alias("main")), "pivot", "left")
        .withColumn("apart", F.col("component") != F.coalesce("main", "pivot"))
    )
    open_bands = members.groupBy("band").agg(F.bool_or("apart").alias("open"), F.sum(F.col("apart").cast("int")).alias("n_apart"))
    own = [F.pmod(F.xxhash64("doc_id"), F.ceil(F.col(size) / BLOCK_DOCUMENTS)).cast("int") for size in ("n_apart", "size")]
    each = [F.explode(F.sequence(F.lit(0), F.ceil(F.col(size) / BLOCK_DOCUMENTS).cast("int") - 1)) for size in ("n_apart", "size")]
    opened = members.join(open_bands.where("open"), "band").join(signed.select("doc_id", "n_shingles", "sketch"), "doc_id")
    columns = ["band", "doc_id", "component", "n_shingles", "sketch"]
    outside = opened.where("apart").select(*columns, own[0].alias("block"), each[1].alias("other_block"), F.lit(True).alias("apart"))
    placed = outside.unionByName(opened.select(*columns, each[0].alias("block"), own[1].alias("other_block"), F.lit(False).alias("apart")))

    def compare(group: pa.Table) -> pa.Table:
        ids, component, size = (group[name].to_numpy() for name in ("doc_id", "component", "n_shingles"))
        apart = group["apart"].to_numpy(zero_copy_only=False)
        bits = sketches(group["sketch"])
        firsts, seconds, unlike = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i in np.flatnonzero(apart):
            differing = np.bitwise_count(bits ^ bits[i]).sum(axis=1)
            near = ~apart & (component != component[i]) & (differing <= most_differences(size, size[i], percent))
            found = np.flatnonzero(near & sizes_fit(size, size[i], percent))
            firsts.append(np.full(len(found), i))
            seconds.append(found)
            unlike.append(differing[found].astype(np.int64))
        first, second = np.concatenate(firsts), np.concatenate(seconds)
        order = np.argsort(np.concatenate(unlike), kind="stable")
        kept, chosen, met = Forests(forests), [], set()
        for i, j in zip(first[order].tolist(), second[order].tolist(), strict=True):
            pair = min(ids[i], ids[j]), max(ids[i], ids[j])
            # A pair of two documents apart can be found from both sides.
            if pair not in met and kept.takes(int(component[i]), int(component[j])):
                chosen.append(pair)
            met.add(pair)
        if len(chosen) < len(met):
            chosen.append((None, None))
        return pa.table({"a": pa.array([a for a, _ in chosen], pa.int64()), "b": pa.array([b for _, b in chosen], pa.int64())})

    return placed.groupBy("band", "block", "other_block").applyInArrow(compare, PAIR_SCHEMA).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's set size and component, and whether it stays.

    The document with the smallest id of a component stays.
    """
    signed = staged(signatures(docs, shingle_words), "signatures")
    named = signed.where("doc_id is not null and set_key is not null")
    copies = named.groupBy("set_key").agg(F.min("doc_id").alias("first"))
    owners = staged(named.select("doc_id", "set_key").join(copies, "set_key").select("doc_id", "first").distinct(), "copies")
    single = named.join(owners.where("doc_id = first").select("doc_id").distinct(), "doc_id", "left_semi")
    banded = single.select("doc_id", F.explode("bands").alias("band")).distinct()
    # Any member can be the pivot; another one in each band finds more links.
    pivots = staged(
        banded.groupBy("band")
        .agg(F.count("*").alias("size"), F.min_by("doc_id", F.xxhash64("doc_id", "band")).alias("pivot"))
        .where("size > 1"),
        "pivots",
    )
    paired = banded.join(pivots, "band").where("doc_id <> pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct()
    best = like_sketches(paired, single, percent).groupBy("a").agg(F.min_by("b", "differing").alias("b"))
    links = confirmed(best, docs, shingle_words, percent)
    same = owners.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    forests, held_back = 1, True
    while held_back:
        apart = staged(left_apart(banded, pivots, connected_components(links), single, percent, forests), "apart")
        held_back = not apart.where("a is null").isEmpty()
        if not apart.isEmpty():
            links = links.unionByName(confirmed(apart.where("a is not null"), docs, shingle_words, percent))
        forests *= 64
    components = connected_components(links.unionByName(same))
    return (
        signed.select("doc_id", "n_shingles")
        .join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of word pairs are alike to 80 percent."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)
