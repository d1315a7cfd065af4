"""Arrow-batch helpers shared by the operators that read text with numpy.

Texts stay in Arrow's layout (one byte buffer plus offsets), so words, their hashes and n-grams
come from array arithmetic over whole batches, without a Python loop over words. Batches are cut
into slices of a few megabytes; a single longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from eventlens.session import ship_code

SLICE_BYTES = 2 << 20
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``max_bytes`` of text each (or one row)."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0))
    ends = np.cumsum(lengths, dtype=np.int64)
    row = 0
    while row < len(ends):
        limit = ends[row] - lengths[row] + max_bytes
        stop = max(row + 1, int(np.searchsorted(ends, limit, side="right")))
        yield batch.slice(row, stop - row)
        row = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and each text's offsets in them; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def append_columns(df: DataFrame, text: str, compute: Callable[[pa.Array], dict[str, list]],
                   fields: list[StructField], keep: list[str] | None = None) -> DataFrame:
    """Add columns computed from slices of a text column, without a shuffle.

    ``compute`` maps a string array to one array per field. ``keep`` names the input columns to
    return (all by default); an input column named like a new one is replaced by it.
    """
    new = {f.name.lower() for f in fields}
    keep = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    source = text if text in keep else "__text"
    ship_code(df.sparkSession)
    slim = df.select(*[F.col(f"`{c}`") for c in keep], *[F.col(text).alias(source)] * (source not in keep))
    schema = StructType([*[df.schema[c] for c in keep], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, source):
                made = compute(part[source])
                yield pa.RecordBatch.from_arrays(
                    [*[part[c] for c in keep], *[made[f.name] for f in fields]],
                    names=[*keep, *[f.name for f in fields]])

    return slim.mapInArrow(run, schema)


def filter_rows(df: DataFrame, text: str, test: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Keep the rows, with all their columns, whose text passes a test on slices of texts."""
    ship_code(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield part.filter(pa.array(test(part[text])))

    return df.mapInArrow(run, df.schema)


class Words(NamedTuple):
    """Words of a slice in text order: row of the text, byte span in the slice, 64-bit hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


@lru_cache(maxsize=8)
def _byte_values(separators: bytes, lower: bool) -> np.ndarray:
    """Value of each byte inside a word (never 0), and 0 for the bytes between words."""
    table = np.arange(1, 257, dtype=np.uint16)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


_BASE = 0x9E3779B97F4A7C55
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64; kept for slices of the usual size."""
    have = _POWERS.get(base)
    if have is None or len(have) < count:
        have = np.ones(1, np.uint64)
        while len(have) < count:
            have = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
        if count <= 2 * SLICE_BYTES:
            _POWERS[base] = have
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible multiply-and-shift finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(texts: pa.Array, separators: bytes = SPACES, lower: bool = True, apart: bytes = b"") -> Words:
    """All words of a string array: maximal runs of bytes that are not ``separators``.

    ``lower`` folds A-Z only. Equal words have equal hashes wherever they stand. A byte of
    ``apart`` after an ASCII letter begins a word of its own.
    """
    data, offsets = text_bytes(texts)
    values = _byte_values(separators, lower)[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = values > 0
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    ends = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    if apart:
        marks = np.flatnonzero(np.isin(data[1:], list(apart))) + 1
        before = data[marks - 1] | 32
        edges = np.concatenate([edges, marks[(before >= 97) & (before < 123)]])
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(data))[:len(data)], out=sums[1:])
    inverse = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
    hashed = mix((sums[end] - sums[start]) * inverse[start])
    return Words(np.searchsorted(offsets, start, side="right") - 1, start, end, hashed)


def ngrams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every run of ``n`` words inside one text."""
    last = len(found.hash) - n + 1
    if last <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashed = found.hash[:last].copy()
    for k in range(1, n):
        hashed = mix(hashed * np.uint64(3) + found.hash[k:last + k])
    first = np.flatnonzero(found.row[:last] == found.row[n - 1:])
    return first, hashed[first]


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All indexes of the ranges that begin at ``starts`` and hold ``counts`` each, in order."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)
