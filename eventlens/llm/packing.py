"""Sequence packing by lexical retrieval.

Documents are tokenized where they lie and collected into shards of a bounded number of pieces.
Each shard has a BM25 inverted index over its pieces. A seed document opens a window, the index
returns its nearest unused neighbours, and these fill the window; the piece that no longer fits is
cut, and its rest is the next seed. No text is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from eventlens.llm.textbatch import ranges, slices, text_bytes, words
from eventlens.session import ship_code

SHARD_PIECES = 1024
REMEMBERED_WORDS = 600_000
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
"""The usual BM25 constants k1 and b."""


class WordTokens:
    """Token ids of words, asked from the tokenizer when a word is first met.

    For tokenizers that drop white space, fold case and keep runs of letters whole, so that a
    text's ids are those of its words in order. Memory is bounded: when ``REMEMBERED_WORDS`` are
    held, all are forgotten.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._forget()

    def _forget(self) -> None:
        self.known, self.slot = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.length = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _merge_words(self, spelled: list[str]) -> list[list[int]]:
        """Ids of each word; plain letters go straight to the tokenizer's merges."""
        tokenize = self.tokenizer.model.tokenize
        made: dict[int, list[int]] = {}
        accented = []
        for i, word in enumerate(spelled):
            if word.isalpha():
                if word.isascii():
                    made[i] = [token.id for token in tokenize(word.lower())]
                else:
                    accented.append(i)
        if accented:
            folded = self.tokenizer.normalizer.normalize_str(" ".join(spelled[i] for i in accented))
            units = self.byte_level.pre_tokenize_str(folded)[0][0].split("\u0120")  # the byte-level space
            for i, word, unit in zip(accented, folded.split(" "), units, strict=True):
                if word.isalpha():
                    made[i] = [token.id for token in tokenize(unit)]
        rest = [i for i in range(len(spelled)) if i not in made]
        encoded = self.tokenizer.encode_batch_fast([spelled[i] for i in rest], add_special_tokens=False)
        made.update((i, e.ids) for i, e in zip(rest, encoded))
        return [made[i] for i in range(len(spelled))]

    def _learn(self, names: np.ndarray, spelled: list[str]) -> None:
        made = self._merge_words(spelled)
        at = np.searchsorted(self.known, names)
        self.known = np.insert(self.known, at, names)
        self.slot = np.insert(self.slot, at, len(self.length) + np.arange(len(names)))
        self.length = np.concatenate([self.length, np.fromiter(map(len, made), np.int64, len(made))])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(made), np.uint32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string array in text order, and the number of ids of each text."""
        raw = text_bytes(texts)[0].tobytes()
        # Special tokens are case-sensitive; without their bracket, case makes no difference.
        found = words(texts, lower=b"<|" not in raw, apart=b".,")
        unique, example, use = np.unique(found.hash, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self.known, unique)
        new = at == len(self.known)
        new[~new] = self.known[at[~new]] != unique[~new]
        if new.any():
            first, last = found.start[example[new]].tolist(), found.end[example[new]].tolist()
            self._learn(unique[new], [raw[a:b].decode("utf-8") for a, b in zip(first, last)])
            at = np.searchsorted(self.known, unique)
        slot = self.slot[at][use]
        starts = np.cumsum(self.length) - self.length
        count = self.length[slot]
        per_text = np.bincount(found.row, count, len(texts)).astype(np.int64)
        return self.ids[ranges(starts[slot], count)], per_text


@lru_cache(maxsize=1)
def _word_tokens(tokenizer: str) -> WordTokens:
    return WordTokens(tokenizer)


class Neighbours:
    """BM25 inverted index over the pieces of one shard, with token ids as terms."""

    def __init__(self, pieces: list[np.ndarray]):
        n = len(pieces)
        size = np.array([len(p) for p in pieces])
        term = np.concatenate(pieces).astype(np.int64)
        pair, often = np.unique(term * n + np.repeat(np.arange(n), size), return_counts=True)
        term, self.piece = np.divmod(pair, n)
        opens = np.flatnonzero(np.diff(term, prepend=-1))
        held = np.diff(np.append(opens, len(term)))
        # A term in half of the pieces or more tells nothing apart: its weight is zero.
        rarity = np.maximum(np.log((n - held + 0.5) / (held + 0.5)), 0.0)
        norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * size / max(1.0, size.mean()))
        self.weight = np.repeat(rarity, held) * often * (SATURATION + 1) / (often + norm[self.piece])
        telling = np.repeat((rarity > 0) & (held > 1), held)
        line = np.repeat(np.arange(len(opens)), held)
        order = np.argsort(self.piece[telling], kind="stable")
        self.terms = line[telling][order]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(self.piece[telling], minlength=n))])
        self.opens, self.held, self.count = opens, held, n

    def scores(self, seed: int) -> np.ndarray:
        """Score of every piece for the terms of one."""
        terms = self.terms[self.first[seed]:self.first[seed + 1]]
        at = ranges(self.opens[terms], self.held[terms])
        return np.bincount(self.piece[at], self.weight[at], self.count)


def fill_windows(pieces: list[np.ndarray], window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of (piece, start, length); every token is in exactly one.

    All are full but those of the last tokens, whose lengths are powers of two and so need no
    padding either.
    """
    index = Neighbours(pieces)
    left = np.array([len(p) for p in pieces])
    free = left > 0
    total, seed, opener = int(left.sum()), 0, -1
    while total:
        room = window if total >= window else 1 << (total.bit_length() - 1)
        if opener < 0:
            seed = opener = seed + int(free[seed:].argmax())
        scores = np.where(free, index.scores(opener), -1.0)
        scores[opener] = np.inf
        filled, cut = [], -1
        total -= room
        while room:
            piece = int(scores.argmax())
            taken = min(room, int(left[piece]))
            filled.append((piece, len(pieces[piece]) - int(left[piece]), taken))
            left[piece] -= taken
            room -= taken
            scores[piece] = -1.0
            if left[piece]:
                cut = piece
            else:
                free[piece] = False
        yield filled
        opener = cut


PIECE = [StructField("start", LongType(), False), StructField("length", LongType(), False),
         StructField("tokens", BinaryType(), False), StructField("doc_tokens", LongType(), False),
         StructField("sequence_id", LongType(), False), StructField("offset", LongType(), False)]


def pack(documents: DataFrame, tokenizer_file: str, window: int = 2048, end_token: int = 1,
         text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Pack tokenized documents into sequences of at most ``window`` tokens (a power of two).

    One row per piece: ``start`` in its document, ``length``, ``tokens`` (ids as little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` there. Every document
    ends with ``end_token``, so a null or empty text is that token alone. Repeated rows are packed
    each. Sequences are full or have a power of two as length. ``keep`` names the document
    columns to carry along (all but the text by default); one named like a new column is replaced.

    A sequence id holds the partition in its upper bits, so a task that runs again gives the same.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    spark = documents.sparkSession
    ship_code(spark)
    shared = spark.sparkContext.broadcast(tokenizer)
    new = {f.name for f in PIECE}
    keep = [c for c in (documents.columns if keep is None else keep) if c not in new and c != text]
    schema = StructType([*[documents.schema[c] for c in keep], *PIECE])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _word_tokens(shared.value).encode
        sequence = TaskContext.get().partitionId() << 36

        def emit(windows, pieces, starts, totals, rows, columns) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for filled in windows:
                offset = 0
                for piece, start, length in filled:
                    ids = pieces[piece][start:start + length]
                    out.append((rows[piece], starts[piece] + start, length, ids.astype("<u4").tobytes(),
                                totals[piece], sequence, offset))
                    offset += length
                sequence += 1
            row, *made = zip(*out)
            kept = pa.Table.from_batches(columns).take(pa.array(row)).combine_chunks() if keep else None
            arrays = [pa.array(values, pa.binary() if i == 2 else pa.int64()) for i, values in enumerate(made)]
            return pa.RecordBatch.from_arrays(
                [*[kept[c].combine_chunks() for c in keep], *arrays], names=[*keep, *[f.name for f in PIECE]])

        pieces, starts, totals, rows, columns, held = [], [], [], [], [], 0
        for batch in batches:
            for part in slices(batch, "__text"):
                ids, counts = encode(part["__text"])
                full = ([], [], [], [])
                ends = np.cumsum(counts)
                for row, (end, count) in enumerate(zip(ends.tolist(), counts.tolist())):
                    document = np.append(ids[end - count:end], np.uint32(end_token))
                    tail = len(document) // window * window
                    for start in range(0, tail, window):
                        for column, value in zip(full, (document[start:start + window], start, count + 1, row)):
                            column.append(value)
                    if tail < len(document):
                        pieces.append(document[tail:].copy())
                        starts.append(tail)
                        totals.append(count + 1)
                        rows.append(held + row)
                kept = part.select(keep)
                if full[0]:
                    yield emit(([(i, 0, window)] for i in range(len(full[0]))), *full, [kept])
                columns.append(kept)
                held += len(kept)
                if len(pieces) >= SHARD_PIECES:
                    yield emit(fill_windows(pieces, window), pieces, starts, totals, rows, columns)
                    pieces, starts, totals, rows, columns, held = [], [], [], [], [], 0
        if pieces:
            yield emit(fill_windows(pieces, window), pieces, starts, totals, rows, columns)

    return documents.select(*[F.col(f"`{c}`") for c in keep], F.col(text).alias("__text")).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece with a checksum."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{folder}/word_bpe_49k.json", keep=["doc_id"])
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
