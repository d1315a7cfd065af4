"""Compression of vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned by a fixed number of assign-and-average rounds on integer components, so codes
do not depend on how the table is partitioned. To find the nearest entry, a part is placed in a cell
of a coarse grid. The entries that can be nearest somewhere in that cell are worked out once, from
their least and greatest distances to it, and remembered; only these are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventlens.llm.tables import written
from eventlens.session import ship_code

SCALE = 1024
LARGEST = 1 << 26
"""Components are held within this, so that squared distances stay exact in 64 bits."""
CELLS_AT_ONCE = 512
REMEMBERED_CELLS = 50_000
ROWS_AT_ONCE = 4096


class NearestEntries:
    """Nearest codebook entry of vector parts, by remembered grid cells."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        spread = float(entries.std()) if entries.size else 0.0
        self.width = max(1, int(spread / 4))
        self.candidates: dict[bytes, np.ndarray] = {}

    def _learn(self, cells: np.ndarray) -> None:
        """Remember, for each cell, the entries not farther at best than another one is at worst."""
        for first in range(0, len(cells), CELLS_AT_ONCE):
            block = cells[first:first + CELLS_AT_ONCE]
            least = np.zeros((len(block), len(self.entries)), np.int64)
            greatest = np.zeros_like(least)
            for low, entry in zip((block * self.width).T, self.entries.T):
                below = low[:, None] - entry
                above = -below - (self.width - 1)
                least += np.maximum(np.maximum(below, above), 0) ** 2
                greatest += np.minimum(below, above) ** 2
            line, entry = np.nonzero(least <= greatest.min(axis=1)[:, None])
            found = np.split(entry, np.flatnonzero(np.diff(line)) + 1)
            self.candidates.update(zip(map(bytes, block), found))

    def find(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry (the lowest at ties) and squared distance of each part."""
        if not len(parts):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        cells = parts // self.width
        names = list(map(bytes, cells))
        if len(self.candidates) > REMEMBERED_CELLS:
            self.candidates.clear()
        new = {name: i for i, name in enumerate(names) if name not in self.candidates}
        self._learn(cells[list(new.values())])
        held = [self.candidates[name] for name in names]
        count = np.fromiter(map(len, held), np.int64, len(held))
        entry = np.concatenate(held)
        line = np.repeat(np.arange(len(parts)), count)
        distance = ((parts[line] - self.entries[entry]) ** 2).sum(axis=1)
        nearest = np.minimum.reduceat(distance, np.cumsum(count) - count)
        ties = np.flatnonzero(distance == nearest[line])
        ties = ties[np.flatnonzero(np.diff(line[ties], prepend=-1))]
        return entry[ties], nearest


@lru_cache(maxsize=2)
def _finders(codebooks: bytes, sizes: tuple[int, ...], count: int) -> list[NearestEntries]:
    """One set per Python worker and codebook, so that cells stay remembered between batches."""
    entries = np.frombuffer(codebooks, np.int64).reshape(count, -1)
    return [NearestEntries(part) for part in np.split(entries, np.cumsum(sizes)[:-1], axis=1)]


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """``floor(1024 * x)`` of each component, one row per vector; vectors must be equally long."""
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), -1)


def _part_sizes(length: int, parts: int) -> tuple[int, ...]:
    return tuple(len(part) for part in np.array_split(np.arange(length), parts))


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has components, all of them finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)


def _batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for first in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(first, ROWS_AT_ONCE)
            yield part, whole_numbers(part[column])


def learn_codebooks(vectors: DataFrame, id: str, vector: str, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """One codebook per part, side by side: row k holds entry k of every part.

    They start as the vectors of the lowest ids (repeated ids in the order of their components).
    Each round assigns all vectors and moves every entry to the rounded-down mean of its parts; an
    entry without parts stays. ``vectors`` must be ``usable`` and equally long. Only sums per entry
    leave the tasks. An empty table gives no entries.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    first = vectors.select(id, vector).orderBy(id, vector).limit(entries).toArrow().combine_chunks()
    if not len(first):
        return np.zeros((0, 0), np.int64)
    codebooks = whole_numbers(first[vector].combine_chunks())
    count, length = codebooks.shape
    sizes = _part_sizes(length, parts)
    names = ["part", "entry", "n", *[f"s{i}" for i in range(max(sizes))]]
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(codebooks.tobytes())

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((parts, count, 1 + max(sizes)), np.int64)
            for _, numbers in _batches(batches, vector):
                for total, finder, own in zip(sums, _finders(shared.value, sizes, count),
                                              np.split(numbers, np.cumsum(sizes)[:-1], axis=1)):
                    entry, _ = finder.find(own)
                    order = np.argsort(entry, kind="stable")
                    opens = np.flatnonzero(np.diff(entry[order], prepend=-1))
                    used = entry[order][opens]
                    total[used, 0] += np.diff(np.append(opens, len(order)))
                    total[used, 1:1 + own.shape[1]] += np.add.reduceat(own[order], opens, axis=0)
            part, entry = np.nonzero(sums[:, :, 0])
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), *map(pa.array, sums[part, entry].T)], names=names)

        summed = (vectors.select(vector).mapInArrow(add, ", ".join(f"{name} long" for name in names))
                  .groupBy("part", "entry").agg(*[F.sum(name).alias(name) for name in names[2:]]).toArrow())
        codebooks = codebooks.copy()
        starts = np.cumsum(sizes) - sizes
        for part, entry, n, *total in zip(*[column.to_pylist() for column in summed.columns]):
            codebooks[entry, starts[part]:starts[part] + sizes[part]] = [s // n for s in total[:sizes[part]]]
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray, vector: str, parts: int = 4, keep: list[str] | None = None) -> DataFrame:
    """Add ``code``, two hex digits per part, and ``error``, the squared distances summed over parts.

    ``vectors`` must be ``usable`` and as long as those that taught the codebooks. Input columns of
    the same names are replaced; ``keep`` limits the columns that are returned.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    kept = [c for c in (vectors.columns if keep is None else keep) if c.lower() not in ("code", "error")]
    slim = vectors.select(*[F.col(f"`{c}`") for c in kept], F.col(vector).alias("__vector"))
    count, length = codebooks.shape
    sizes = _part_sizes(length, parts)
    shared = spark.sparkContext.broadcast(codebooks.tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, numbers in _batches(batches, "__vector"):
            found = [finder.find(own) for finder, own in zip(_finders(shared.value, sizes, count),
                                                             np.split(numbers, np.cumsum(sizes)[:-1], axis=1))]
            entry = np.stack([e for e, _ in found], axis=1).astype(np.uint8)
            digits = entry.tobytes().hex()
            code = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in kept], pa.array(code, pa.string()), pa.array(sum(d for _, d in found))], names=[*kept, "code", "error"])

    schema = StructType([*[vectors.schema[c] for c in kept], StructField("code", StringType())]).add("error", "long")
    return slim.mapInArrow(run, schema)


def codebooks_digest(codebooks: np.ndarray, parts: int = 4) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and position."""
    books = np.array_split(codebooks, parts, axis=1)
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable embedding, and the error summed over its label.

    Vectors that are null or hold null or non-finite components are left out, and so are those of
    another length than the one with the lowest id. Repeated rows are coded each. A label's sum is
    null if it exceeds 64 bits.
    """
    vectors = usable(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label"), "embedding")
    length = vectors.select("vec_id", F.size("embedding").alias("n")).orderBy("vec_id", "n").limit(1).collect()
    vectors = vectors.where(F.size("embedding") == (length[0]["n"] if length else 0))
    codebooks = learn_codebooks(vectors, "vec_id", "embedding")
    coded = written(encode(vectors, codebooks, "embedding", keep=["vec_id", "label"]), "vector-codes")
    by_label = written(coded.groupBy("label").agg(F.try_sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "of_label")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
