"""Order-dependent building blocks that stay parallel when one key holds much of the data.

Running aggregates and "previous row" lookups are naturally written as window functions over
``Window.partitionBy(key).orderBy(seq)``. That puts every row of a key into one task, so a
sensor holding a third of all readings would make one task do a third of the job. Here the
order column is cut into contiguous chunks (ranges of ``seq`` or of event seconds) and the
window runs per ``(key, chunk)``. A small per-chunk summary (one row per key and chunk) is
prefix-combined over the chunks and joined back, which restores the exact per-key result.

The number of chunks is planned from the data: ``rows / rows_per_chunk``. When the data fits in
one chunk the extra summary step is skipped and the plan is a plain window.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from math import inf, nextafter

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Upper bound on rows that one chunk of one key holds, which bounds the rows one window
# task sorts for a hot key.
DEFAULT_ROWS_PER_CHUNK = 2_000_000
# A per-chunk table of a global (unkeyed) operator has one row per chunk; below this many
# chunks it is broadcast to the join, above it the join shuffles.
BROADCAST_CHUNK_LIMIT = 200_000
CHUNK = "_chunk"
# Session setting that overrides DEFAULT_ROWS_PER_CHUNK for the named jobs.
ROWS_PER_CHUNK_CONF = "eventlens.rowsPerChunk"


def rows_per_chunk(spark, default: int = DEFAULT_ROWS_PER_CHUNK) -> int:
    """Rows per chunk for this session: ``eventlens.rowsPerChunk`` if set, else the default."""
    return int(spark.conf.get(ROWS_PER_CHUNK_CONF, str(default)))


@dataclass(frozen=True)
class Chunking:
    """Contiguous ranges of an integral order column, cut at ``edges``.

    A row's range is the number of edges at or below its value, so the index never decreases along
    the column and every chunk is a contiguous range of the order. A value that many rows share (a
    clock that stands still) is a range of its own, one of ``crowded``, and is cut further at the
    ``tie_edges`` of the column that orders equal values.
    """

    column: str
    edges: tuple[float, ...] = ()
    ties: str | None = None
    crowded: tuple[int, ...] = ()
    tie_edges: tuple[float, ...] = ()

    @property
    def count(self) -> int:
        return len(self.edges) + 1 + len(self.crowded) * len(self.tie_edges)

    @property
    def single(self) -> bool:
        return not self.edges


def single_chunk(column: str) -> Chunking:
    """No chunking: every key is one window partition."""
    return Chunking(column)


# Sampled rows per planned chunk. Chunk sizes then differ by about 7% from the target.
SAMPLE_PER_CHUNK = 200


def planning_sample(df: DataFrame, rows_per_chunk: int) -> DataFrame:
    """The rows of ``df`` that chunk edges are read from: about ``SAMPLE_PER_CHUNK`` a chunk."""
    fraction = SAMPLE_PER_CHUNK / rows_per_chunk
    return df if fraction >= 1 else df.sample(fraction, seed=17)


def plan_chunks(df: DataFrame, column: str,
                rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                total_rows: int | None = None, sample: DataFrame | None = None,
                ties: str | None = None) -> Chunking:
    """Cut ``column`` at its quantiles, so that every chunk has about ``rows_per_chunk`` rows.

    The edges follow the values themselves, so gaps, bursts and far outliers do not fill some
    chunks more than others. Rows of equal value stay together, unless ``ties`` names the column
    that orders them: a value that fills more than one chunk is then cut at quantiles of that. When the caller knows the
    row count (``total_rows``, an upper bound is enough) and it fits one chunk, no job runs.
    ``sample`` (see ``planning_sample``) may be given where sampling before a costly step helps.
    """
    n = df.count() if total_rows is None else total_rows
    count = -(-n // rows_per_chunk)
    if count <= 1:
        return single_chunk(column)
    sample = planning_sample(df, rows_per_chunk) if sample is None else sample
    found = sample.agg(F.percentile_approx(column, [i / count for i in range(1, count)],
                                           max(10_000, 20 * count))).first()[0]
    quantiles = [float(e) for e in found or ()]
    crowded = sorted({a for a, b in pairwise(quantiles) if a == b}) if ties else []
    edges = sorted({*quantiles, *[max(value + 1, nextafter(value, inf)) for value in crowded]})
    if not crowded:
        return Chunking(column, tuple(edges))
    equal = sample.filter(F.col(column).cast("double").isin(crowded))
    cuts = sum(quantiles.count(value) for value in crowded) + 1
    found = equal.agg(F.percentile_approx(ties, [i / cuts for i in range(1, cuts)], max(10_000, 20 * cuts))).first()[0]
    return Chunking(column, tuple(edges), ties, tuple(edges.index(value) + 1 for value in crowded),
                    tuple(sorted({float(e) for e in found or ()})))


def with_chunk(df: DataFrame, chunking: Chunking) -> DataFrame:
    """Add the chunk index, found by a binary search of the edges in the JVM."""
    if chunking.single:
        return df.withColumn(CHUNK, F.lit(0).cast("bigint"))
    d = _with_range(df, chunking.column, chunking.edges, CHUNK)
    if not chunking.tie_edges:
        return d
    d = _with_range(d, chunking.ties, chunking.tie_edges, "_tie")
    inside = F.when(F.col(CHUNK).isin(*chunking.crowded), F.col("_tie")).otherwise(0)
    return d.withColumn(CHUNK, F.col(CHUNK) * (len(chunking.tie_edges) + 1) + inside).drop("_tie")


def _with_range(df: DataFrame, column: str, edges: tuple[float, ...], name: str) -> DataFrame:
    search = Bucketizer(splits=[-inf, *edges, inf], inputCol=column, outputCol=name)
    return search.transform(df).withColumn(name, F.col(name).cast("bigint"))


def _carry_join(rows: DataFrame, carry: DataFrame, keys: list[str],
                chunking: Chunking) -> DataFrame:
    """Left-join a per-(key, chunk) carry table back onto the rows.

    For a global operator the carry table has one row per chunk, a size fixed by the plan,
    so it is broadcast when small; keyed carry tables grow with the keys and are joined
    normally (the rows are already partitioned by key and chunk).
    """
    if not keys and chunking.count <= BROADCAST_CHUNK_LIMIT:
        carry = F.broadcast(carry)
    return rows.join(carry, [*keys, CHUNK], "left")


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` of ``value`` over earlier rows of the key.

    kind is ``min``, ``max``, ``sum``, ``count`` or ``first`` (value of the key's first row).
    With ``inclusive=False`` the current row is left out (null or 0 when there is none).
    """

    name: str
    value: Column
    kind: str
    inclusive: bool = True


_WITHIN = {"min": F.min, "max": F.max, "sum": F.sum, "count": F.count}


def with_running(df: DataFrame, keys: list[str], order: list[str], chunking: Chunking,
                 aggs: list[Running]) -> DataFrame:
    """Add one column per running aggregate, computed per key in ``order``.

    ``order`` must be ascending columns whose first column is the chunking column.
    """
    d = with_chunk(df, chunking)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    for a in aggs:
        frame = w.rowsBetween(Window.unboundedPreceding, 0 if a.inclusive else -1)
        if a.kind == "first":
            if not a.inclusive:
                raise ValueError("a running 'first' is always inclusive")
            d = d.withColumn(f"_in_{a.name}", F.first(a.value).over(frame))
        else:
            d = d.withColumn(f"_in_{a.name}", _WITHIN[a.kind](a.value).over(frame))
    if chunking.single:
        for a in aggs:
            within = F.col(f"_in_{a.name}")
            if a.kind == "count":
                within = F.coalesce(within, F.lit(0))
            d = d.withColumn(a.name, within)
        return d.drop(CHUNK, *[f"_in_{a.name}" for a in aggs])

    summary_cols = []
    for a in aggs:
        if a.kind == "first":
            summary_cols.append(F.min_by(a.value, F.struct(*order)).alias(f"_ch_{a.name}"))
        elif a.kind == "count":
            summary_cols.append(F.count(a.value).alias(f"_ch_{a.name}"))
        else:
            summary_cols.append(_WITHIN[a.kind](a.value).alias(f"_ch_{a.name}"))
    # Summaries come from a partial hash aggregate of the input rather than from the sorted
    # windows, so the carry branch shuffles one small row per task and chunk, not every row.
    summary = with_chunk(df, chunking).groupBy(*keys, CHUNK).agg(*summary_cols)
    wp = Window.partitionBy(*keys).orderBy(CHUNK)
    earlier = wp.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for a in aggs:
        ch = F.col(f"_ch_{a.name}")
        if a.kind == "first":
            pre = F.first(ch).over(wp.rowsBetween(Window.unboundedPreceding, 0))
        elif a.kind in ("count", "sum"):
            pre = F.sum(ch).over(earlier)
        else:
            pre = _WITHIN[a.kind](ch).over(earlier)
        carry_cols.append(pre.alias(f"_pre_{a.name}"))
    carry = summary.select(*keys, CHUNK, *carry_cols)
    d = _carry_join(d, carry, keys, chunking)
    for a in aggs:
        pre, within = F.col(f"_pre_{a.name}"), F.col(f"_in_{a.name}")
        if a.kind == "first":
            out = pre
        elif a.kind == "count":
            out = F.coalesce(pre, F.lit(0)) + F.coalesce(within, F.lit(0))
        elif a.kind == "sum":
            out = F.when(pre.isNull(), within).when(within.isNull(), pre).otherwise(pre + within)
        elif a.kind == "min":
            out = F.least(pre, within)
        else:
            out = F.greatest(pre, within)
        d = d.withColumn(a.name, out)
    return d.drop(CHUNK, *[f"_{p}_{a.name}" for a in aggs for p in ("in", "pre")])


def with_predecessors(df: DataFrame, keys: list[str], order: list[str], chunking: Chunking,
                      payload: list[str], k: int, prefix: str = "prev") -> DataFrame:
    """Add struct columns ``prev1`` .. ``prevk``: the k rows before each row of its key.

    The payload columns are packed in each struct. Rows inside a chunk use ``lag``; the first
    k rows of a chunk take their predecessors from the tail of the key's earlier chunks. The
    tails (the last k rows of every chunk) form a small table in which each row's predecessor
    is its true predecessor, so one ``lag`` over it yields the carry for the next chunk.
    """
    d = with_chunk(df, chunking).withColumn("_row", F.struct(*payload))
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    d = d.withColumn("_pos", F.row_number().over(w))
    for j in range(1, k + 1):
        d = d.withColumn(f"_lag{j}", F.lag("_row", j).over(w))
    if chunking.single:
        for j in range(1, k + 1):
            d = d.withColumnRenamed(f"_lag{j}", f"{prefix}{j}")
        return d.drop(CHUNK, "_row", "_pos")

    wc = Window.partitionBy(*keys).orderBy(CHUNK)
    if k == 1:
        # The last row of each chunk, by a partial hash aggregate of the input.
        # With one payload and one order column max_by keeps a fixed-width buffer, so Spark
        # can hash-aggregate; a struct maximum needs a sort-based aggregate.
        grouped = with_chunk(df, chunking).groupBy(*keys, CHUNK)
        if len(payload) == 1 and len(order) == 1:
            last = grouped.agg(F.max_by(payload[0], order[0]).alias("_v")).select(
                *keys, CHUNK, F.struct(F.col("_v").alias(payload[0])).alias("_tail0"))
        else:
            last = (grouped.agg(F.max(F.struct(*order, F.struct(*payload).alias("_row")))
                                .alias("_last"))
                    .select(*keys, CHUNK, F.col("_last._row").alias("_tail0")))
    else:
        d = d.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys, CHUNK)))
        tails = d.filter(F.col("_pos") > F.col("_n") - k).select(*keys, CHUNK, *order, "_row",
                                                               "_pos", "_n")
        wt = Window.partitionBy(*keys).orderBy(*order)
        for i in range(1, k):
            tails = tails.withColumn(f"_tail{i}", F.lag("_row", i).over(wt))
        last = (tails.filter(F.col("_pos") == F.col("_n"))
                .withColumnRenamed("_row", "_tail0"))
    carry = last.select(*keys, CHUNK, *[F.lag(f"_tail{i}", 1).over(wc).alias(f"_carry{i}")
                                        for i in range(k)])
    d = _carry_join(d, carry, keys, chunking)
    for j in range(1, k + 1):
        value = F.col(f"_lag{j}")
        for pos in range(1, j + 1):
            value = F.when(F.col("_pos") == pos, F.col(f"_carry{j - pos}")).otherwise(value)
        d = d.withColumn(f"{prefix}{j}", value)
    leftovers = [c for c in ("_n",) if c in d.columns]
    return d.drop(CHUNK, "_row", "_pos", *leftovers, *[f"_lag{j}" for j in range(1, k + 1)],
                  *[f"_carry{i}" for i in range(k)])
