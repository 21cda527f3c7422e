"""Keyed, ordered sequence operators that scale past hot keys.

Several reports walk one key's reports in time order: gap sessions, the last
four reports of a vehicle, runs inside a zone, blocks of equal values, the
latest time seen so far.  Written as a plain ``Window.partitionBy(key)``, each
key becomes one task, and a single hot key (the unprovisioned vehicle id 0
alone is about a tenth of all reports) would then have to be sorted by one
executor.

Every operator here therefore cuts each key's sequence into *chunks*: ranges
of the primary order column (``chunk`` below, e.g. one hour of report time).
The expensive row-level work runs per (key, chunk), so the largest task holds
one chunk of the hottest key.  Chunks are then stitched together through a
small table that has a bounded number of rows per chunk (the first and last
few rows, or one summary row), so the only per-key work left is over at most
a few rows per chunk and never over a key's full rows.

The chunk expression must be non-decreasing in the order: rows that compare
equal in the order must fall in the same chunk.  Key columns must not be null.  Results do not depend on the
chunk width; it only sets how work is spread (``chunk_width`` parameters).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default chunk width for report time in seconds.  At the hottest key's rate,
# one chunk is the largest unit of work any task receives.
DEFAULT_CHUNK_SECONDS = 3600
# Rows that a task sorts at once, on average.
TASK_ROWS = 1 << 18

_PARTIAL = {
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
    "count": F.count,
    "bit_or": F.bit_or,
}
_MERGE = {
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
    "count": F.sum,
    "bit_or": F.bit_or,
}

Agg = tuple[str, str, Column]


def time_chunk(seconds: Column, width_s: int = DEFAULT_CHUNK_SECONDS) -> Column:
    """Chunk number of a time in seconds: floor(seconds / width)."""
    return F.floor(seconds.cast("long") / F.lit(int(width_s))).cast("long")


def in_bounded_tasks(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows that are equal in ``by`` brought together, in as many tasks as their number calls for.

    Counts the rows.  Left alone, Spark sizes tasks by compressed bytes or by a
    fixed number of them, and what a task sorts in memory grows with the input.
    """
    return df.repartition(1 + df.count() // TASK_ROWS, *by)


def _join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols``.

    Plain equality (not null-safe) keeps the join keys the raw columns, so a
    side already hash-partitioned by them - the output of a per-(key, chunk)
    window - is not shuffled again; key columns must therefore be non-null.
    """
    return left.join(right, list(cols), how)


def _merges(aggs: Sequence[Agg]) -> list[Column]:
    return [_MERGE[kind](F.col(name)).alias(name) for name, kind, _ in aggs]


# --------------------------------------------------------------------------
# Gap sessions
# --------------------------------------------------------------------------


def session_fragments(
    df: DataFrame,
    keys: Sequence[str],
    micros: Column,
    gap_s: int,
    aggs: Sequence[Agg] = (),
    chunk_width_s: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """The sessions of each (key, chunk), as if nothing lay outside the chunk.

    Returns ``keys``, ``_chunk``, the first and last time ``_t1`` and ``_t2``, and
    the ``aggs``.  See :func:`gap_sessions` for the arguments.
    """
    keys = list(keys)
    cols = [F.col(k) for k in keys] + [micros.cast("long").alias("_t")]
    cols += [col.alias(name) for name, _, col in aggs]
    d = df.select(*cols).where(F.col("_t").isNotNull())
    d = d.withColumn("_chunk", F.floor(F.col("_t") / F.lit(int(chunk_width_s) * 1_000_000)).cast("long"))
    window = F.session_window(F.timestamp_micros(F.col("_t")), f"{int(gap_s)} seconds")
    return d.groupBy(*keys, "_chunk", window.alias("_sw")).agg(
        F.min("_t").alias("_t1"),
        F.max("_t").alias("_t2"),
        *[_PARTIAL[kind](F.col(name)).alias(name) for name, kind, _ in aggs],
    ).drop("_sw")


def merged_fragments(fragments: DataFrame, keys: Sequence[str], gap_s: int, aggs: Sequence[Agg]) -> DataFrame:
    """Fragments of several inputs as if they had been one.

    Within each (key, chunk), fragments that overlap or lie at most ``gap_s``
    seconds apart become one.
    """
    by_chunk = [*keys, "_chunk"]
    in_order = Window.partitionBy(*by_chunk).orderBy("_t1", "_t2")
    reached = F.max("_t2").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("_t1") - reached > F.lit(int(gap_s) * 1_000_000), F.lit(True))
    numbered = fragments.withColumn("_new", apart.cast("long")).withColumn(
        "_n", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        numbered.groupBy(*by_chunk, "_n")
        .agg(F.min("_t1").alias("_t1"), F.max("_t2").alias("_t2"), *_merges(aggs))
        .drop("_n")
    )


def linked_fragments(fragments: DataFrame, keys: Sequence[str], gap_s: int) -> tuple[DataFrame, DataFrame]:
    """Fragments that are sessions of their own, and those that may go on in another chunk.

    Only the first and last fragment of a chunk can go on.  These get the number
    ``_sid`` of their session within the key.
    """
    in_chunk = Window.partitionBy(*keys, "_chunk")
    frag = fragments.withColumn(
        "_edge",
        (F.col("_t1") == F.min("_t1").over(in_chunk))
        | (F.col("_t2") == F.max("_t2").over(in_chunk)),
    )
    by_key = Window.partitionBy(*keys).orderBy("_t1", "_t2")
    new_session = F.coalesce(
        (F.col("_t1") - F.lag("_t2").over(by_key)) > F.lit(int(gap_s) * 1_000_000), F.lit(True)
    )
    edge = frag.where(F.col("_edge")).withColumn("_new", new_session.cast("long"))
    edge = edge.withColumn(
        "_sid", F.sum("_new").over(by_key.rowsBetween(Window.unboundedPreceding, 0))
    )
    return frag.where(~F.col("_edge")), edge


def gap_sessions(
    df: DataFrame,
    keys: Sequence[str],
    micros: Column,
    gap_s: int,
    aggs: Sequence[Agg] = (),
    chunk_width_s: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Sessions of each key: consecutive times at most ``gap_s`` apart.

    ``micros`` is the event time as microseconds since 1970 (a long).  A new
    session starts where the time since the previous row of the key exceeds
    ``gap_s`` seconds; a gap of exactly ``gap_s`` stays in the session.  Rows
    with a null time are ignored.  Returns one row per session with ``keys``
    and every aggregate of ``aggs``: tuples ``(name, kind, column)`` where kind
    is min, max, sum, count or bit_or.

    Plan: Spark's ``session_window`` sessionizes each (key, chunk) with a
    partial aggregate before the shuffle.  A session that crosses a chunk edge
    is then the first or last fragment of its chunks, so only those edge
    fragments (at most two per chunk) are merged per key.
    """
    return joined_sessions(session_fragments(df, keys, micros, gap_s, aggs, chunk_width_s), keys, gap_s, aggs)


def joined_sessions(fragments: DataFrame, keys: Sequence[str], gap_s: int, aggs: Sequence[Agg]) -> DataFrame:
    """Whole sessions from the fragments of all chunks."""
    return _sessions(*linked_fragments(fragments, keys, gap_s), keys, aggs)


def _sessions(interior: DataFrame, edge: DataFrame, keys: Sequence[str], aggs: Sequence[Agg]) -> DataFrame:
    out_cols = [*keys, *[name for name, _, _ in aggs]]
    merged = edge.groupBy(*keys, "_sid").agg(*_merges(aggs)).select(*out_cols)
    return interior.select(*out_cols).unionByName(merged)


def sessions_ended_by(
    fragments: DataFrame, keys: Sequence[str], gap_s: int, aggs: Sequence[Agg], last_us: int
) -> tuple[DataFrame, DataFrame]:
    """The sessions whose last time is at most ``last_us``, and the fragments of all others."""
    interior, edge = linked_fragments(fragments, keys, gap_s)
    edge = edge.withColumn("_last", F.max("_t2").over(Window.partitionBy(*keys, "_sid")))
    ended = _sessions(interior.where(F.col("_t2") <= last_us), edge.where(F.col("_last") <= last_us), keys, aggs)
    still_open = interior.where(F.col("_t2") > last_us).select(*fragments.columns).unionByName(
        edge.where(F.col("_last") > last_us).select(*fragments.columns)
    )
    return ended, still_open


# --------------------------------------------------------------------------
# Last-N frames: rows ending N successive equal values
# --------------------------------------------------------------------------


def _frame_condition(window, n: int) -> Column:
    cond = F.col("_v").isNotNull()
    for k in range(1, n):
        cond = cond & (F.lag("_v", k).over(window) == F.col("_v"))
    return F.coalesce(cond, F.lit(False))


def repeated_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: Column,
    n: int,
    chunk: Column,
    oldest: dict[str, Column],
) -> DataFrame:
    """Rows that end ``n`` successive rows of their key with one equal value.

    Within each key, rows are taken in ``order``.  A row qualifies when it and
    its ``n - 1`` immediate predecessors all have the same non-null ``value``;
    a run of m such rows gives m - n + 1 rows.  Each returned row keeps its own
    columns and adds, for every ``name -> column`` of ``oldest``, that column's
    value on the oldest of the n rows.

    Plan: per (key, chunk) a window computes each row's position and its
    n - 1 predecessors, which decides every row from position n - 1 on.  The
    first n - 1 rows of a chunk need rows of earlier chunks: they are decided
    in a second window over only the first and last n - 1 rows of every chunk,
    which contains the needed predecessors in the right order.
    """
    keys = list(keys)
    order = list(order)
    d = df.withColumn("_chunk", chunk).withColumn("_v", value)
    for name, col in oldest.items():
        d = d.withColumn(f"_o_{name}", col)
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    whole_chunk = Window.partitionBy(*keys, "_chunk")
    d = d.withColumn("_i", F.row_number().over(local) - 1).withColumn(
        "_size", F.count(F.lit(1)).over(whole_chunk)
    )
    internal = ["_chunk", "_v", "_i", "_size", "_q"] + [f"_o_{name}" for name in oldest]

    body = d.withColumn("_q", _frame_condition(local, n))
    for name in oldest:
        body = body.withColumn(name, F.lag(f"_o_{name}", n - 1).over(local))
    body = body.where((F.col("_i") >= n - 1) & F.col("_q"))

    edge_rows = d.where((F.col("_i") < n - 1) | (F.col("_i") >= F.col("_size") - (n - 1)))
    across = Window.partitionBy(*keys).orderBy("_chunk", "_i")
    heads = edge_rows.withColumn("_q", _frame_condition(across, n))
    for name in oldest:
        heads = heads.withColumn(name, F.lag(f"_o_{name}", n - 1).over(across))
    heads = heads.where((F.col("_i") < n - 1) & F.col("_q"))
    return body.unionByName(heads).drop(*internal)


# --------------------------------------------------------------------------
# Closed runs: stretches of rows inside a set, closed by the next row outside
# --------------------------------------------------------------------------


def closed_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    inside: Column,
    chunk: Column,
    aggs: Sequence[Agg],
    closing: dict[str, Column],
    with_open: bool = False,
) -> DataFrame:
    """Totals of each maximal run of inside rows, with the row that closed it.

    Within a key, in ``order``, a run is a maximal stretch of consecutive rows
    for which ``inside`` is true; the next row for which it is false or null
    closes the run.  Runs with no closing row give nothing.  Returns ``keys``,
    ``n_inside`` (rows in the run), the ``aggs`` over the run's rows and the
    ``closing`` columns taken from the closing row.  ``with_open`` also returns
    each key's last run if no row has closed it yet, and adds ``closed``.

    Plan: the number of tasks follows the number of rows, which are counted
    first.  Each row's run number is the count of closing rows before it.  That
    count is found per (key, chunk) with a window and offset by the closing
    rows of earlier chunks, a prefix sum over one row per chunk.  The runs are
    then partial aggregates per (key, chunk, run) merged per (key, run).
    """
    keys = list(keys)
    order = list(order)
    d = df.withColumn("_chunk", chunk).withColumn("_in", F.coalesce(inside, F.lit(False)))
    d = in_bounded_tasks(d, [*keys, "_chunk"])
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn(
        "_lrun",
        F.coalesce(F.sum(F.when(F.col("_in"), 0).otherwise(1)).over(before), F.lit(0)).cast("long"),
    )
    # An outside row closes nothing unless an inside row comes right before it or
    # it is the chunk's first closing row, which may end an earlier run.  All
    # others go before they would each become a group of their own.
    d = d.withColumn("_after", F.lag("_in").over(local)).where(F.col("_in") | F.col("_after") | (F.col("_lrun") == 0))
    # A fragment, and a run, holds at most one closing row, so each closing
    # column is a plain max over outside rows (hash-aggregated, no struct).
    frag = d.groupBy(*keys, "_chunk", "_lrun").agg(
        F.count(F.when(F.col("_in"), 1)).alias("n_inside"),
        *[_PARTIAL[kind](F.when(F.col("_in"), col)).alias(name) for name, kind, col in aggs],
        F.count(F.when(~F.col("_in"), 1)).alias("_closed"),
        *[F.max(F.when(~F.col("_in"), col)).alias(f"_c_{name}") for name, col in closing.items()],
    )
    # Closing rows per chunk, as a partial aggregate of the input itself: one
    # row per (key, chunk) leaves each map task, instead of a second pass
    # through the windowed fragments.
    per_chunk = (
        df.select(*keys, chunk.alias("_chunk"), F.coalesce(inside, F.lit(False)).alias("_in"))
        .groupBy(*keys, "_chunk")
        .agg(F.count(F.when(~F.col("_in"), 1)).alias("_cout"))
    )
    by_key = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.withColumn("_carry", F.coalesce(F.sum("_cout").over(by_key), F.lit(0)))
    frag = _join_on(frag, per_chunk.select(*keys, "_chunk", "_carry"), [*keys, "_chunk"])
    frag = frag.withColumn("_run", F.col("_carry") + F.col("_lrun"))
    runs = frag.groupBy(*keys, "_run").agg(
        F.sum("n_inside").alias("n_inside"),
        *_merges(aggs),
        F.sum("_closed").alias("_closed"),
        *[F.max(f"_c_{name}").alias(name) for name in closing],
    )
    runs = runs.where(F.col("n_inside") > 0)
    out_cols = [*keys, "n_inside", *[name for name, _, _ in aggs], *closing]
    if with_open:
        return runs.select(*out_cols, (F.col("_closed") > 0).alias("closed"))
    return runs.where(F.col("_closed") > 0).select(*out_cols)


# --------------------------------------------------------------------------
# Equal-value blocks
# --------------------------------------------------------------------------


def equal_value_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: Column,
    chunk: Column,
    aggs: Sequence[Agg],
    last: dict[str, Column],
) -> DataFrame:
    """Maximal blocks of consecutive rows of a key with one equal value.

    A null value is a block of its own and never equals a neighbour.  Returns
    ``keys``, ``value``, ``n_rows``, the ``aggs`` over the block, and the
    ``last`` columns taken from the block's last row in ``order``.

    Plan: blocks are found per (key, chunk) by a running count of value
    changes and aggregated there.  Only a chunk's first and last block can
    continue across a chunk edge, so just those edge fragments (at most two
    per chunk) are merged per key, where a chunk's first block joins the
    previous chunk's last block when their values are equal.
    """
    keys = list(keys)
    order = list(order)
    d = df.withColumn("_chunk", chunk).withColumn("_v", value)
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    prev = F.lag("_v").over(local)
    start = F.col("_v").isNull() | prev.isNull() | (F.col("_v") != prev)
    d = d.withColumn(
        "_lblk", F.sum(start.cast("long")).over(local.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn(
        # Position of the row in the key's order, as one long: chunk, then
        # row number within the chunk.  max_by on it picks a block's last row
        # inside Spark's hash aggregation.
        "_at", F.col("_chunk") * F.lit(2**31) + F.row_number().over(local)
    )
    frag = d.groupBy(*keys, "_chunk", "_lblk").agg(
        F.max("_v").alias("value"),
        F.count(F.lit(1)).alias("n_rows"),
        *[_PARTIAL[kind](col).alias(name) for name, kind, col in aggs],
        F.max("_at").alias("_last_at"),
        *[F.max_by(col, F.col("_at")).alias(f"_l_{name}") for name, col in last.items()],
    )
    in_chunk = Window.partitionBy(*keys, "_chunk")
    frag = frag.withColumn(
        "_edge", (F.col("_lblk") == 1) | (F.col("_lblk") == F.max("_lblk").over(in_chunk))
    )
    out_cols = [
        *keys, "value", "n_rows", *[name for name, _, _ in aggs],
        *[F.col(f"_l_{name}").alias(name) for name in last],
    ]
    interior = frag.where(~F.col("_edge")).select(*out_cols)

    by_key = Window.partitionBy(*keys).orderBy("_chunk", "_lblk")
    continues = (
        (F.lag("_chunk").over(by_key) != F.col("_chunk"))
        & (F.lag("value").over(by_key) == F.col("value"))
    )
    edge = frag.where(F.col("_edge")).withColumn(
        "_new", (~F.coalesce(continues, F.lit(False))).cast("long")
    )
    edge = edge.withColumn("_blk", F.sum("_new").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    merged = edge.groupBy(*keys, "_blk").agg(
        F.max("value").alias("value"),
        F.sum("n_rows").alias("n_rows"),
        *_merges(aggs),
        *[F.max_by(f"_l_{name}", "_last_at").alias(f"_l_{name}") for name in last],
    ).select(*out_cols)
    return interior.unionByName(merged)


# --------------------------------------------------------------------------
# Greatest earlier value
# --------------------------------------------------------------------------


def greatest_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: Column,
    chunk: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the key's earlier rows.

    Earlier means strictly before in ``order``; the first row gets null.  Rows
    that tie in ``order`` must be identical, as redelivered copies are.

    Plan: a running maximum per (key, chunk), combined with the maximum of all
    earlier chunks of the key, computed from one row per chunk.
    """
    keys = list(keys)
    order = list(order)
    d = df.withColumn("_chunk", chunk).withColumn("_val", value)
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    d = d.withColumn("_lmax", F.max("_val").over(local.rowsBetween(Window.unboundedPreceding, -1)))
    per_chunk = df.select(*keys, chunk.alias("_chunk"), value.alias("_val")).groupBy(
        *keys, "_chunk"
    ).agg(F.max("_val").alias("_cmax"))
    by_key = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.withColumn("_carry", F.max("_cmax").over(by_key))
    d = _join_on(d, per_chunk.select(*keys, "_chunk", "_carry"), [*keys, "_chunk"], "left")
    return d.withColumn(name, F.greatest("_lmax", "_carry")).drop("_chunk", "_val", "_lmax", "_carry")
