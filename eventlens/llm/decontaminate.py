"""Benchmark decontamination with suffix arrays over the training texts.

Each slice of training text is one shard: its word suffixes are sorted, and every benchmark suffix
is looked up by binary search. Neighbouring hits join into the longest verbatim matches, with their
places in the text. Suffixes that open no benchmark passage are left out of the array, as no search
could end at them. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from eventlens.llm.textbatch import NOT_ALPHANUMERIC, append_columns, filter_rows, ngrams, ranges, words

BLOCK_CHARS = 16 << 20
MATCH = StructType([StructField("item_id", StringType(), False), StructField("start", LongType(), False),
                    StructField("length", LongType(), False)])
ARROW_MATCH = pa.struct([pa.field("item_id", pa.string(), False), pa.field("start", pa.int64(), False),
                         pa.field("length", pa.int64(), False)])


class Passages(NamedTuple):
    """Benchmark windows of one block of items, ready for binary search."""

    item_ids: np.ndarray
    vocabulary: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    uses: np.ndarray
    """Per distinct window, where its uses start in ``item`` and ``offset``."""
    item: np.ndarray
    offset: np.ndarray
    opening: int
    openings: np.ndarray


def _suffixes(ranks: np.ndarray, row: np.ndarray, first: np.ndarray, depth: int) -> np.ndarray:
    """The first ``depth`` word ranks of each suffix as sortable bytes; 0 past the text's end."""
    at = first[:, None] + np.arange(depth)
    inside = at < len(row)
    at = np.minimum(at, len(row) - 1)
    inside &= row[at] == row[first][:, None]
    return np.ascontiguousarray(np.where(inside, ranks[at], 0).astype(">u4")).view(f"S{4 * depth}")[:, 0]


def _passages(items: list[tuple[str, str]], window: int) -> Passages | None:
    found = words(pa.array([text for _, text in items], pa.string()), NOT_ALPHANUMERIC)
    if not len(found.hash):
        return None
    size = np.bincount(found.row, minlength=len(items))
    place = np.arange(len(found.row)) - np.concatenate([[0], np.cumsum(size)])[found.row]
    first = np.flatnonzero((place + window <= size[found.row]) | (place == 0))
    length = np.minimum(window, size[found.row[first]])
    vocabulary = np.unique(found.hash)
    ranks = np.searchsorted(vocabulary, found.hash) + 1
    keys = _suffixes(ranks, found.row, first, window)
    low, one, use = np.unique(keys, return_index=True, return_inverse=True)
    order = np.argsort(use, kind="stable")
    opened = np.frombuffer(low.tobytes().ljust(4 * window * len(low), b"\0"), ">u4").reshape(-1, window)
    high = np.where(opened == 0, 0xFFFFFFFF, opened).astype(">u4").view(f"S{4 * window}")[:, 0]
    opening = int(min(length.min(), 4))
    starts, hashed = ngrams(found, opening)
    return Passages(np.array([item for item, _ in items], object), vocabulary, low, high, length[one],
                    np.concatenate([[0], np.cumsum(np.bincount(use))]), found.row[first][order], place[first][order],
                    opening, np.unique(hashed[np.isin(starts, first)]))


def _search(known: Passages, texts: pa.Array, window: int) -> dict[str, pa.Array]:
    found = words(texts, NOT_ALPHANUMERIC)
    n_words = pa.array(np.bincount(found.row, minlength=len(texts)))
    starts, hashed = ngrams(found, known.opening)
    near = np.minimum(np.searchsorted(known.openings, hashed), len(known.openings) - 1)
    first = starts[known.openings[near] == hashed]
    empty = pa.ListArray.from_arrays(pa.array(np.zeros(len(texts) + 1, np.int32)), pa.array([], ARROW_MATCH))
    if not len(first):
        return {"n_words": n_words, "matches": empty}
    rank = np.minimum(np.searchsorted(known.vocabulary, found.hash), len(known.vocabulary) - 1)
    rank = np.where(known.vocabulary[rank] == found.hash, rank + 1, 0)
    suffixes = _suffixes(rank, found.row, first, window)
    order = np.argsort(suffixes)
    suffixes, first = suffixes[order], first[order]
    low = np.searchsorted(suffixes, known.low, "left")
    count = np.searchsorted(suffixes, known.high, "right") - low
    hit = np.flatnonzero(count)
    if not len(hit):
        return {"n_words": n_words, "matches": empty}
    # One line per place in a training text and use of its passage in an item.
    at, passage = first[ranges(low[hit], count[hit])], np.repeat(hit, count[hit])
    uses = np.diff(known.uses)[passage]
    use = ranges(known.uses[passage], uses)
    at, length = np.repeat(at, uses), np.repeat(known.length[passage], uses)
    item, shift = known.item[use], at - known.offset[use]
    order = np.lexsort((at, shift, item))
    at, length, item, shift = at[order], length[order], item[order], shift[order]
    begins = np.ones(len(at), bool)
    begins[1:] = ((item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (at[1:] != at[:-1] + 1)
                  | (found.row[at[1:]] != found.row[at[:-1]]))
    begin = np.flatnonzero(begins)
    last = np.append(begin[1:], len(at)) - 1
    row, start, longest = found.row[at[begin]], at[begin], at[last] + length[last] - at[begin]
    order = np.lexsort((item[begin], start, row))
    row, start, longest, item = row[order], start[order], longest[order], item[begin][order]
    start = start - np.searchsorted(found.row, row)
    matches = pa.StructArray.from_arrays(
        [pa.array(known.item_ids[item], pa.string()), pa.array(start), pa.array(longest)], fields=list(ARROW_MATCH))
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(texts)))]).astype(np.int32)
    return {"n_words": n_words, "matches": pa.ListArray.from_arrays(pa.array(offsets), matches)}


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str, str]]]:
    """Benchmark items in blocks of bounded size; the first block may be empty."""
    block, chars = [], 0
    for row in benchmark.select(F.col(item).cast("string"), F.coalesce(F.col(text), F.lit(""))).toLocalIterator():
        if block and chars + len(row[1]) > BLOCK_CHARS:
            yield block
            block, chars = [], 0
        block.append((row[0] or "", row[1]))
        chars += len(row[1])
    yield block


def find_matches(documents: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                 item: str = "item_id", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words`` and ``matches``: passages of benchmark items that stand in each text.

    Texts are compared by lower-cased words of letters, digits and non-ASCII characters. A match is
    at least ``window`` words long, or a whole item that has fewer. It is as long as the texts agree
    and gives the item and the first word and number of words in the document. Null and empty
    texts have no words and match nothing, on both sides. Repeated rows are searched each; input
    columns with the names of new ones are replaced.

    The benchmark is broadcast in blocks of at most ``BLOCK_CHARS`` characters (a longer item is a
    block of its own), and each block passes over the documents where they lie.
    """
    spark = documents.sparkSession
    keep = [c for c in (documents.columns if keep is None else keep) if c not in ("n_words", "matches")]
    fields = [StructField("n_words", LongType(), False), StructField("matches", ArrayType(MATCH, False), False)]
    found, parts = documents.withColumn("__source", F.col(text)), []
    for block in _blocks(benchmark, item, text):
        shared = spark.sparkContext.broadcast(_passages(block, window))

        def compute(texts: pa.Array, shared=shared) -> dict[str, pa.Array]:
            if shared.value is None:
                count = np.bincount(words(texts, NOT_ALPHANUMERIC).row, minlength=len(texts))
                none = pa.ListArray.from_arrays(pa.array(np.zeros(len(texts) + 1, np.int32)), pa.array([], ARROW_MATCH))
                return {"n_words": pa.array(count), "matches": none}
            return _search(shared.value, texts, window)

        if parts:  # an earlier block: keep its matches beside the text for this pass
            found = found.withColumnRenamed("matches", parts[-1])
        found = append_columns(found, "__source", compute, fields, [*keep, "__source", *parts])
        parts.append(f"__matches_{len(parts)}")
    return found.select(*[F.col(f"`{c}`") for c in keep], "n_words",
                        (F.concat("matches", *parts[:-1]) if parts[:-1] else F.col("matches")).alias("matches"))


def covered_words(matches: Column) -> Column:
    """Number of words that lie in at least one match."""
    spans = F.sort_array(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["length"]).alias("end"))))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, start, lambda done, s: F.struct(
        F.greatest(done["end"], s["end"]).alias("end"),
        (done["n"] + F.greatest(s["end"] - F.greatest(done["end"], s["start"]), F.lit(0).cast("long"))).alias("n")),
        lambda done: done["n"])


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                        item: str = "item_id") -> DataFrame:
    """The rows that share no passage with the benchmark, with all their columns; see ``find_matches``."""
    for block in _blocks(benchmark, item, text):
        shared = documents.sparkSession.sparkContext.broadcast(_passages(block, window))

        def clean(texts: pa.Array, shared=shared) -> np.ndarray:
            if shared.value is None:
                return np.ones(len(texts), bool)
            return np.diff(_search(shared.value, texts, window)["matches"].offsets) == 0

        documents = filter_rows(documents, text, clean)
    return documents


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = find_matches(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"),
                         spark.read.parquet(f"{data_dir}/benchmark.parquet"), keep=["doc_id"])
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select("doc_id", "n_words", covered_words(F.col("matches")).alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.size("matches") > 0).alias("contaminated"))
