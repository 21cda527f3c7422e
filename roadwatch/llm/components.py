"""Connected components of links between documents, as joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.text import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that every linked id reaches: columns ``id`` and ``component``.

    ``links`` has columns ``a`` and ``b``.  Every round hangs all neighbours of
    an id on the smallest one, first the larger neighbours, then the smaller
    ones, until nothing moves.  A round is groups and joins of links, written
    to shared storage; no component is ever gathered in one place.
    """
    edges = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while before != (now := mark(edges)):
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = (
            both.join(smallest, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        edges = staged(smaller.unionByName(smallest.select("a", F.col("least").alias("b"))).distinct(), "links")
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def mark(edges: DataFrame) -> tuple:
    """Count and checksum of the links; equal for equal links."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
