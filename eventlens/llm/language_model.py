"""Language-model scores: an interpolated modified Kneser-Ney bigram model.

Spark counts the word pairs of the training texts. The counts are stored on the cluster's shared
folder as arrays sorted by hash, in shards of bounded size; a hash's upper bits name its shard. The
Python workers map the shards into memory and look words and pairs up by binary search, so a worker
holds only the pages that its texts touch.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType

from eventlens.llm.textbatch import append_columns, mix, slices, words
from eventlens.session import run_folder, ship_code

SHARD_BYTES = 16 << 20
FLUSH_TOKENS = 3 << 20
START, END = np.uint64(1), np.uint64(2)
WORD_BITS = 48
STATS = ("count", "followed", "after", "once", "twice", "more")
"""Per word: its occurrences, pairs it opens, distinct words before it, and distinct words after it
seen once, twice and more often."""


def _pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ids before and at every token, and tokens per text; an end token closes each text."""
    found = words(texts)
    ids = found.hash >> np.uint64(64 - WORD_BITS)
    size = np.bincount(found.row, minlength=len(texts)) + 1
    ends = np.cumsum(size)
    token = np.full(ends[-1], END)
    before = np.full(ends[-1], START)
    at = np.arange(len(ids)) + found.row
    token[at] = ids
    before[at + 1] = ids
    return before, token, size


def _pair_key(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + token)


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, an index of each, and the sum of its values."""
    order = np.argsort(keys, kind="stable")
    opens = np.flatnonzero(np.diff(keys[order], prepend=keys[order[:1]] ^ np.uint64(1)))
    return keys[order[opens]], order[opens], np.add.reduceat(values[order], opens, axis=0)


def _bounds(shards: int, bits: int) -> np.ndarray:
    """First key of every shard when ``bits``-bit keys are dealt out in ranges."""
    return np.array([-(-(s << bits) // shards) for s in range(shards)], np.uint64)


def _narrow(ids: np.ndarray) -> bytes:
    return ids.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WORD_BITS // 8].tobytes()


def _widen(raw: list[bytes]) -> np.ndarray:
    narrow = np.frombuffer(b"".join(raw), np.uint8).reshape(-1, WORD_BITS // 8)
    wide = np.zeros((len(narrow), 8), np.uint8)
    wide[:, :WORD_BITS // 8] = narrow
    return wide.view("<u8")[:, 0]


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    if re.match("(file:)?/", folder):
        return fs.LocalFileSystem(), re.sub("^(file:)?/+", "/", folder)
    return fs.FileSystem.from_uri(folder)


def _store(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array in one move, so a task that runs again replaces it by the same."""
    store, base = _storage(folder)
    store.create_dir(base)
    part = f"{base}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).tobytes())
    store.move(part, f"{base}/{name}")


@lru_cache(maxsize=4096)
def _mapped(folder: str, name: str, kind: str) -> np.ndarray:
    """A stored array, mapped into memory; an empty one if its shard had no entries."""
    store, base = _storage(folder)
    info = store.get_file_info(f"{base}/{name}")
    if info.type == fs.FileType.NotFound or not info.size:
        return np.zeros(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{base}/{name}", kind, "r")
    with store.open_input_file(f"{base}/{name}") as remote:
        return np.frombuffer(remote.read_buffer(), kind)


def _count_pairs(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Distinct pairs of a task's texts with their counts, packed by shard."""
    bounds = _bounds(shards, 64)

    def packed(held: list) -> pa.RecordBatch:
        before, token = (np.concatenate(column) for column in zip(*held))
        keys, index, count = _sums(_pair_key(before, token), np.ones(len(token), np.int64))
        cuts = np.append(np.searchsorted(keys, bounds), len(keys))
        rows = [(s, _narrow(before[index[a:b]]), _narrow(token[index[a:b]]), count[a:b].astype("<u4").tobytes())
                for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["shard", "before", "token", "count"])

    held, tokens = [], 0
    for batch in batches:
        for part in slices(batch, "text"):
            before, token, _ = _pairs(part["text"])
            held.append((before, token))
            tokens += len(token)
            if tokens >= FLUSH_TOKENS:
                yield packed(held)
                held, tokens = [], 0
    if held:
        yield packed(held)


def _merge_pairs(rows: pa.Table, folder: str, shards: int) -> pa.Table:
    """Store one shard of pairs; return what it adds to the statistics of each word."""
    before, token = _widen(rows["before"].to_pylist()), _widen(rows["token"].to_pylist())
    count = np.frombuffer(b"".join(rows["count"].to_pylist()), "<u4").astype(np.int64)
    keys, index, count = _sums(_pair_key(before, token), count)
    before, token = before[index], token[index]
    shard = rows["shard"][0].as_py()
    _store(folder, f"pairs-{shard}", keys)
    _store(folder, f"pair-counts-{shard}", np.minimum(count, 0xFFFFFFFF).astype("<u4"))
    word, use = np.unique(np.concatenate([before, token]), return_inverse=True)
    opener, closer = use[:len(before)], use[len(before):]
    stats = np.stack([np.bincount(at, weight, len(word)) for at, weight in (
        (closer, count), (opener, count), (closer, None), *((opener, test) for test in (count == 1, count == 2, count > 2)))], axis=1)
    cuts = np.append(np.searchsorted(word, _bounds(shards, WORD_BITS)), len(word))
    seen = [int((count == k).sum()) for k in (3, 4)]
    out = []
    for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        if a < b:
            out.append((s, _narrow(word[a:b]), stats[a:b].astype("<i8").T.tobytes(), *seen))
            seen = [0, 0]
    return pa.table([pa.array(c) for c in zip(*out)], names=MERGED.names)


def _merge_words(rows: pa.Table, folder: str) -> pa.Table:
    """Store one shard of words; return its totals."""
    word = _widen(rows["word"].to_pylist())
    stats = np.concatenate([np.frombuffer(raw, "<i8").reshape(len(STATS), -1).T for raw in rows["stats"].to_pylist()])
    word, _, stats = _sums(word, stats)
    shard = rows["shard"][0].as_py()
    _store(folder, f"words-{shard}", word)
    _store(folder, f"word-stats-{shard}", stats.astype("<i8"))
    count, _, after, once, twice, _ = stats.T
    totals = [count.sum(), (count > 0).sum(), after.sum(), once.sum(), twice.sum(),
              *(sum(rows[c].to_pylist()) for c in ("thrice", "four_times")), *((after == k).sum() for k in (1, 2, 3, 4))]
    return pa.table([pa.array([int(t)]) for t in totals], names=TOTALS.names)


PACKED = StructType([StructField("shard", LongType()), *[StructField(c, BinaryType()) for c in ("before", "token", "count")]])
MERGED = StructType([StructField("shard", LongType()), StructField("word", BinaryType()), StructField("stats", BinaryType()),
                     StructField("thrice", LongType()), StructField("four_times", LongType())])
TOTALS = StructType([StructField(c, LongType()) for c in (
    "tokens", "vocabulary", "pairs", "pairs_1", "pairs_2", "pairs_3", "pairs_4", "after_1", "after_2", "after_3", "after_4")])


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4.

    Where a small table lacks one of these, the usual one half, one and one and a half are used.
    """
    if not (n1 and n2 and n3 and n4):
        return np.array([0.0, 0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    return np.array([0.0, *(min(max(k - (k + 1) * y * more / n, 0.0), float(k))
                            for k, n, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))])


class KneserNey(NamedTuple):
    folder: str
    shards: int
    totals: dict[str, int]


def train(texts: DataFrame, text: str = "text", folder: str | None = None) -> KneserNey:
    """Count all texts and store the model below ``folder`` (by default the shared folder).

    Null texts count as empty, and repeated rows each time. An empty table gives a model that
    knows no word and gives every token the same probability.
    """
    spark = texts.sparkSession
    ship_code(spark)
    folder = folder or run_folder(spark, "language-model")
    plain = texts.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = plain.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))
    pairs = plain.mapInArrow(lambda batches: _count_pairs(batches, shards), PACKED)
    merged = pairs.groupBy("shard").applyInArrow(lambda rows: _merge_pairs(rows, folder, shards), MERGED)
    totals = merged.groupBy("shard").applyInArrow(lambda rows: _merge_words(rows, folder), TOTALS)
    summed = totals.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in TOTALS.names]).first()
    return KneserNey(folder, shards, summed.asDict())


def _look_up(keys: np.ndarray, model: KneserNey, bits: int, names: str, values: str, kind: str, width: int) -> np.ndarray:
    """Stored values of sorted keys; zero where a key is unknown."""
    out = np.zeros((len(keys), width), np.int64)
    cuts = np.append(np.searchsorted(keys, _bounds(model.shards, bits)), len(keys))
    for shard in np.flatnonzero(np.diff(cuts)):
        a, b = cuts[shard], cuts[shard + 1]
        known = _mapped(model.folder, f"{names}-{shard}", "<u8")
        if len(known):
            at = np.minimum(np.searchsorted(known, keys[a:b]), len(known) - 1)
            hit = known[at] == keys[a:b]
            out[a:b][hit] = _mapped(model.folder, f"{values}-{shard}", kind).reshape(-1, width)[at[hit]]
    return out


def _log_probabilities(model: KneserNey, before: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of every token after the one before it, and the token's training count."""
    totals = model.totals
    word, use = np.unique(np.concatenate([before, token]), return_inverse=True)
    stats = _look_up(word, model, WORD_BITS, "words", "word-stats", "<i8", len(STATS))
    opener, own = stats[use[:len(before)]], stats[use[len(before):]]
    pair, use = np.unique(_pair_key(before, token), return_inverse=True)
    together = _look_up(pair, model, 64, "pairs", "pair-counts", "<u4", 1)[use, 0]

    # Lowest order: in how many contexts a word is new, smoothed with equal chances for all.
    off = discounts(*(totals[f"after_{k}"] for k in (1, 2, 3, 4)))
    after, pairs, kinds = own[:, 2], totals["pairs"], totals["vocabulary"]
    lower = np.full(len(token), 1 / (kinds + 1))
    if pairs:
        many = kinds - totals["after_1"] - totals["after_2"]
        freed = off[1] * totals["after_1"] + off[2] * totals["after_2"] + off[3] * many
        lower = (after - off[np.minimum(after, 3)] + freed / (kinds + 1)) / pairs
    off = discounts(*(totals[f"pairs_{k}"] for k in (1, 2, 3, 4)))
    followed = np.maximum(opener[:, 1], 1)
    higher = (together - off[np.minimum(together, 3)] + (opener[:, 3:] @ off[1:]) * lower) / followed
    return np.log10(np.where(opener[:, 1] > 0, higher, lower)), own[:, 0]


def score(df: DataFrame, model: KneserNey, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` of each whole text.

    Tokens are the words (A-Z folded) and one end token, so a null or empty text has one.
    ``score`` is the model's log10 probability of the text and ``base_score`` that of smoothed word
    counts alone. ``n_known`` counts tokens met in training. Input columns of the same names are
    replaced.
    """

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        before, token, size = _pairs(texts)
        log, count = _log_probabilities(model, before, token)
        opens = np.cumsum(size) - size
        unigram = np.log10((count + 0.5) / (model.totals["tokens"] + 0.5 * (model.totals["vocabulary"] + 1)))
        total = np.add.reduceat(log, opens)
        return {"n_tokens": pa.array(size), "n_known": pa.array(np.add.reduceat((count > 0).astype(np.int64), opens)),
                "base_score": pa.array(np.add.reduceat(unigram, opens)), "score": pa.array(total),
                "perplexity": pa.array(10 ** np.minimum(-total / size, 300))}

    return append_columns(df, text, compute, [
        *[StructField(c, LongType(), False) for c in ("n_tokens", "n_known")],
        *[StructField(c, DoubleType(), False) for c in ("base_score", "score", "perplexity")]], keep)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on four fifths of them.

    ``held_out`` marks the others, chosen by a checksum of their id.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False)))
    model = train(documents.where(~F.col("held_out")))
    return score(documents, model, keep=["doc_id", "held_out"]).withColumn(
        "train_tokens", F.lit(model.totals["tokens"]).cast("long"))
