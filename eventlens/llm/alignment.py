"""Alignment of two tokenizers: which tokens of one cover the same text as which of the other.

Both tokenizers cut a text into consecutive byte ranges. A backward as-of merge finds, for the start
of every token, the token of the other side that covers it; both directions together give all pairs
that overlap. Where the ranges of a pair end together, both sides close a group, and the pair is a
link. How often an id pair is linked in the whole corpus tells which ids stand for each other.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from eventlens.llm.tables import written
from eventlens.llm.textbatch import SLICE_BYTES, append_columns, ranges, slices, text_bytes
from eventlens.session import ship_code

SPACE_SIGN = "▁"
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How byte-level tokenizers cut a text before they merge bytes."""
CUT = re.compile("(?<=[^ ]) (?=[!-~])")
REMEMBERED_WORDS = 400_000
COMMON_SHARE = 1 << 20
"""Id pairs with at least one in so many links are broadcast, so there are at most so many of them."""
PAIRS_IN_MEMORY = 1 << 22

Tokenizers = tuple[str, bytes]
"""A byte-level tokenizer's JSON text, and a sentencepiece model."""


def read_tokenizers(byte_level: str, pieces: str) -> Tokenizers:
    """Read both tokenizer files where the job is planned."""
    with open(byte_level, encoding="utf-8") as first, open(pieces, "rb") as second:
        return first.read(), second.read()


def _byte_of_sign() -> dict[str, int]:
    """Byte-level vocabularies spell printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def byte_level_vocabulary(tokenizer: str) -> dict[bytes, int]:
    """Bytes and id of each token, without special ones; ids must follow the order of the merges."""
    stated, sign = json.loads(tokenizer), _byte_of_sign()
    vocabulary = stated["model"]["vocab"]
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in stated["model"]["merges"]]
    if stated["pre_tokenizer"]["type"] != "ByteLevel" or [vocabulary[m] for m in merged] != [*range(256, 256 + len(merged))]:
        raise ValueError("not a byte-level tokenizer whose ids follow its merges")
    special = {token["content"] for token in stated["added_tokens"]}
    return {bytes(map(sign.__getitem__, name)): i for name, i in vocabulary.items() if name not in special}


class Side(NamedTuple):
    """Tokens of a batch of texts in order: the text's number, byte range in the batch, and id."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    id: np.ndarray


class PairedTokens:
    """Token ids of both tokenizers for stretches of text that begin at a space.

    Neither tokenizer joins a space to the character before it, so a text may be cut in front of
    single spaces and its tokens are those of the parts. Repeated parts are tokenized once.
    """

    def __init__(self, tokenizers: Tokenizers):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        vocabulary = byte_level_vocabulary(tokenizers[0])
        self.first = Encoding("byte-level", pat_str=WORDS, mergeable_ranks=vocabulary, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=tokenizers[1])
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(SPACE_SIGN in piece.lstrip(SPACE_SIGN) for piece in pieces):
            raise ValueError("the vocabulary has pieces that span a space")
        self.spelled = [[b""] * (max(vocabulary.values()) + 1), [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace(SPACE_SIGN, " ").encode()
            for i, piece in enumerate(pieces)]]
        for token, i in vocabulary.items():
            self.spelled[0][i] = token
        self.sizes = [np.fromiter(map(len, side), np.int64, len(side)) for side in self.spelled]
        self._forget()

    def _forget(self) -> None:
        self.slot: dict[str, int] = {}
        self.ids = [np.zeros(0, np.int32)] * 2
        self.count = [np.zeros(0, np.int64)] * 2
        self.exact = np.zeros(0, bool)

    def _learn(self, parts: list[str]) -> None:
        encode, raw = self.first.encode_ordinary, [part.encode() for part in parts]
        made = [encode(part) for part in parts], self.second.encode([part[1:] for part in parts], num_threads=1)
        exact = np.ones(len(parts), bool)
        for side, (ids, spelled) in enumerate(zip(made, self.spelled)):
            exact &= np.fromiter((b"".join([spelled[i] for i in own]) == whole for own, whole in zip(ids, raw)),
                                 bool, len(parts))
            self.ids[side] = np.concatenate([self.ids[side], np.fromiter(chain.from_iterable(ids), np.int32)])
            self.count[side] = np.concatenate([self.count[side], np.fromiter(map(len, ids), np.int64, len(ids))])
        self.slot.update(zip(parts, range(len(self.exact), len(self.exact) + len(parts))))
        self.exact = np.concatenate([self.exact, exact])

    def encode(self, texts: pa.Array) -> tuple[Side, Side]:
        """Tokens of all texts; a text that one of the tokenizers does not spell back has none."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        space, nothing = pa.scalar(" ", texts.type), pa.scalar("", texts.type)
        spaced = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(space, texts, nothing))
        data, offsets = text_bytes(spaced)
        cut = np.zeros(len(data) + 1, bool)
        after = data[2:]
        plain = (after > 32) & ~np.isin(after, [0xC2, 0xE1, 0xE2, 0xE3])  # not even the start of a wide space
        cut[1:len(data) - 1] = (data[1:-1] == 32) & (data[:-2] != 32) & plain
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(cut)
        text = np.searchsorted(offsets, start, side="right") - 1
        if not len(start):
            empty = np.zeros(0, np.int64)
            return (Side(empty, empty, empty, empty),) * 2
        edges = np.append(start, len(data)).astype(np.int64)
        parts = pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(edges), pa.py_buffer(data)])
        coded = parts.dictionary_encode()
        unique = coded.dictionary.to_pylist()
        if len(self.slot) > REMEMBERED_WORDS:
            self._forget()
        new = [part for part in unique if part not in self.slot]
        if new:
            self._learn(new)
        slot = np.fromiter(map(self.slot.__getitem__, unique), np.int64, len(unique))[coded.indices.to_numpy()]
        whole = np.bincount(text[~self.exact[slot]], minlength=len(texts)) == 0
        kept = whole[text]
        slot, text, start = slot[kept], text[kept], start[kept]
        return self._side(0, slot, text, start), self._side(1, slot, text, start)

    def _side(self, side: int, slot: np.ndarray, text: np.ndarray, start: np.ndarray) -> Side:
        count = self.count[side]
        ids = self.ids[side][ranges((np.cumsum(count) - count)[slot], count[slot])]
        size = self.sizes[side][ids]
        end = np.cumsum(size)
        # Texts without tokens leave gaps between the others.
        first = np.cumsum(count[slot]) - count[slot]
        end += np.repeat(start - (end - size)[first], count[slot]) if len(ids) else 0
        return Side(np.repeat(text, count[slot]), end - size, end, ids)


@lru_cache(maxsize=1)
def _paired_tokens(tokenizers: Tokenizers) -> PairedTokens:
    """One per Python worker, so that words stay remembered between batches."""
    return PairedTokens(tokenizers)


def links(first: Side, second: Side) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the token pairs whose byte ranges end together, in text order.

    The merge keys hold the text's number above the byte offset, so no token meets another text's.
    """
    frames = [pd.DataFrame({"place": side.text << 40 | side.start, name: np.arange(len(side.id))})
              for side, name in ((first, "first"), (second, "second"))]
    covering = pd.merge_asof(frames[0], frames[1], on="place")
    covered = pd.merge_asof(frames[1], frames[0], on="place", allow_exact_matches=False)
    covered = covered[covered["first"].notna()]
    overlaps = [np.concatenate([covering[name].to_numpy(np.int64), covered[name].to_numpy(np.int64)])
                for name in ("first", "second")]
    together = first.end[overlaps[0]] == second.end[overlaps[1]]
    return np.sort(overlaps[0][together]), np.sort(overlaps[1][together])


def _digits(most: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of 0 to ``most`` behind a free first column, and how many there are."""
    texts = [str(i).encode() for i in range(most + 1)]
    width = len(texts[-1])
    table = np.frombuffer(b"".join(b" " + t.ljust(width) for t in texts), np.uint8).reshape(-1, width + 1)
    return table, np.fromiter(map(len, texts), np.int64, len(texts))


_DIGITS = lru_cache(maxsize=1)(_digits)


def spell_groups(first: Side, second: Side, closes: tuple[np.ndarray, np.ndarray], texts: int) -> list[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``: ids of both sides, in order."""
    sides, group = (first, second), []
    for side, last in zip(sides, closes):
        closed = np.zeros(len(side.id), np.int64)
        closed[last] = 1
        group.append(np.cumsum(closed) - closed)
    table, length = _DIGITS(max((int(side.id.max(initial=0)) for side in sides), default=0) | 0xFFFF)
    # A token stands behind all tokens of earlier groups and, on the second side, those of the first.
    place = [np.arange(len(first.id)) + np.append(0, closes[1] + 1)[group[0]],
             np.arange(len(second.id)) + (closes[0] + 1)[group[1]]]
    ids = np.zeros(len(first.id) + len(second.id), np.int64)
    mark = np.full(len(ids), ord(","), np.uint8)
    text = np.zeros(len(ids), np.int64)
    for side, at, number, sign in zip(sides, place, group, b";|"):
        ids[at], text[at] = side.id, side.text
        mark[at[np.flatnonzero(np.diff(number, prepend=-1))]] = sign
    opens = np.flatnonzero(np.diff(text, prepend=-1))
    shown = np.arange(table.shape[1]) <= length[ids][:, None]
    shown[opens, 0] = False
    signs = table[ids]
    signs[:, 0] = mark
    ends = np.cumsum(np.bincount(text, length[ids] + 1, texts).astype(np.int64) - np.bincount(text[opens], minlength=texts))
    whole = signs[shown].tobytes()
    return [whole[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


class Aligned(NamedTuple):
    """What is known of a batch of texts: counts per text, spelled groups, and link codes with their number."""

    tokens: tuple[np.ndarray, np.ndarray]
    linked: np.ndarray
    groups: list[bytes]
    codes: np.ndarray


def align_batch(tokens: PairedTokens, texts: pa.Array) -> Aligned:
    first, second = tokens.encode(texts)
    closes = links(first, second)
    sizes = [len(side) for side in tokens.spelled]
    code = np.uint32 if sizes[0] * sizes[1] <= 1 << 32 else np.uint64
    codes = first.id[closes[0]].astype(code) * code(sizes[1]) + second.id[closes[1]].astype(code)
    return Aligned(tuple(np.bincount(side.text, minlength=len(texts)) for side in (first, second)),
                   np.bincount(first.text[closes[0]], minlength=len(texts)), spell_groups(first, second, closes, len(texts)), codes)


def _parts(text: str) -> Iterator[str]:
    """A long text in parts of bounded size, cut at spaces that no token crosses."""
    start = 0
    while (found := CUT.search(text, start + SLICE_BYTES)) is not None:
        yield text[start:found.start()]
        start = found.end()
    yield text[start:]


def _align_long(tokens: PairedTokens, text: str) -> dict[str, list]:
    """One text aligned part by part, so that memory does not grow with it (but for its links)."""
    digest, counts, codes = hashlib.sha256(), np.zeros(3, np.int64), []
    for part in _parts(text):
        found = align_batch(tokens, pa.array([part]))
        if not found.linked[0]:
            return {"n_a": [0], "n_b": [0], "n_groups": [0], "groups_sha256": [""], "links": [b""]}
        digest.update((b";" if counts[2] else b"") + found.groups[0])
        counts += [found.tokens[0][0], found.tokens[1][0], found.linked[0]]
        codes.append(found.codes.tobytes())
    return {"n_a": counts[:1], "n_b": counts[1:2], "n_groups": counts[2:], "groups_sha256": [digest.hexdigest()],
            "links": [b"".join(codes)]}


FIELDS = [StructField("n_a", LongType(), False), StructField("n_b", LongType(), False),
          StructField("n_groups", LongType(), False), StructField("groups_sha256", StringType(), False),
          StructField("links", BinaryType(), False)]


def align(df: DataFrame, tokenizers: Tokenizers, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add token counts, groups and links of both tokenizers for each whole text.

    ``n_a``, ``n_b``: tokens of the byte-level and of the piece tokenizer, both given the text behind
    one space. ``n_groups``: stretches between offsets where tokens of both sides end.
    ``groups_sha256``: digest of ``a1,a2|b1;a3|b2,b3``, the ids of all groups. ``links``: a code,
    ``a * size of the second vocabulary + b``, for each pair of tokens that end together, in 4 bytes
    each or, where the vocabularies are too large for that, in 8.

    A null or empty text, and one that either tokenizer does not spell back byte for byte, has no
    tokens: zeros and empty values. Repeated rows are aligned each. Input columns named like the new
    ones are replaced. Very long texts are worked through in parts.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizers)

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        tokens = _paired_tokens(shared.value)
        if len(texts) == 1 and len(texts[0].as_py() or "") > SLICE_BYTES:
            made = _align_long(tokens, texts[0].as_py())
        else:
            found = align_batch(tokens, texts)
            ends = np.cumsum(found.linked) * found.codes.itemsize
            codes = found.codes.tobytes()
            made = {"n_a": found.tokens[0], "n_b": found.tokens[1], "n_groups": found.linked,
                    "groups_sha256": [hashlib.sha256(g).hexdigest() if g else "" for g in found.groups],
                    "links": [codes[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]}
        return {field.name: pa.array(made[field.name], kind) for field, kind in
                zip(FIELDS, [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()])}

    return append_columns(df, text, compute, FIELDS, keep)


def _by_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches with a bounded number of links (or one row)."""
    return (part for batch in batches for part in slices(batch, "links"))


def _codes(batch: pa.RecordBatch) -> np.ndarray:
    """All link codes of a batch; their width follows from how many there are."""
    codes = b"".join(batch["links"].to_pylist())
    return np.frombuffer(codes, f"<u{len(codes) // max(pc.sum(batch['n_groups']).as_py() or 0, 1) or 4}").astype(np.int64)


def count_pairs(aligned: DataFrame, vocabulary: int) -> DataFrame:
    """How many links hold each id pair, and whether no pair with the same second id has more.

    ``vocabulary`` is the size of the second tokenizer. Tasks sum before they shuffle.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, often = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _by_links(batches):
            new, times = np.unique(_codes(batch), return_counts=True)
            codes, back = np.unique(np.concatenate([codes, new]), return_inverse=True)
            often = np.bincount(back, np.concatenate([often, times]), len(codes)).astype(np.int64)
            if len(codes) > PAIRS_IN_MEMORY:
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(often)], names=["pair", "n"])
                codes, often = codes[:0], often[:0]
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(often)], names=["pair", "n"])

    ship_code(aligned.sparkSession)
    counted = written(aligned.select("n_groups", "links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")),
                      "pair-counts").withColumn("b", F.col("pair") % vocabulary)
    highest = counted.groupBy("b").agg(F.max("n").alias("highest"))
    # One row per id of the second vocabulary.
    return counted.join(F.broadcast(highest), "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def score_links(aligned: DataFrame, pairs: DataFrame, row: str) -> DataFrame:
    """Add ``n_best``, links whose pair is the most frequent of its second id, and ``count_sum``,
    the corpus-wide counts summed over the links.

    Frequent pairs, at most ``COMMON_SHARE`` of them by the share they must have, are broadcast; the
    links of all others are joined. ``row`` names a column that tells the rows apart.
    """
    spark = aligned.sparkSession
    ship_code(spark)
    total = pairs.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") >= total / COMMON_SHARE
    common = pairs.where(is_common).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast([common[c].to_numpy() for c in ("pair", "n", "best")])

    def look_up(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        pair, codes = shared.value[0], _codes(batch)
        line = np.repeat(np.arange(len(batch)), batch["n_groups"].to_numpy())
        at = np.minimum(np.searchsorted(pair, codes), max(len(pair) - 1, 0))
        return line, codes, at, pair[at] == codes if len(pair) else np.zeros(len(codes), bool)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, n, best = shared.value
        for batch in _by_links(batches):
            line, _, at, known = look_up(batch)
            sums = np.zeros((2, len(batch)), np.int64)
            np.add.at(sums[0], line[known], best[at[known]])
            np.add.at(sums[1], line[known], n[at[known]])
            kept = [name for name in batch.schema.names if name != "links"]
            yield pa.RecordBatch.from_arrays([*[batch[name] for name in kept], *map(pa.array, sums)],
                                             names=[*kept, "n_best", "count_sum"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_links(batches):
            line, codes, _, known = look_up(batch)
            yield pa.RecordBatch.from_arrays([batch[row].take(pa.array(line[~known])), pa.array(codes[~known])], names=[row, "pair"])

    kept = [field for field in aligned.schema if field.name != "links"]
    added = [StructField("n_best", LongType()), StructField("count_sum", LongType())]
    scored = aligned.mapInArrow(add, StructType([*kept, *added]))
    rare = (aligned.select(row, "n_groups", "links").mapInArrow(others, StructType([aligned.schema[row], StructField("pair", LongType())]))
            .join(pairs.where(~is_common), "pair")
            .groupBy(row).agg(F.count_if("best").alias("more_best"), F.sum("n").alias("more_sum")))
    more = {"n_best": "more_best", "count_sum": "more_sum"}
    return scored.join(rare, row, "left").select(
        *[field.name for field in kept], *[(F.col(c) + F.coalesce(F.col(m), F.lit(0))).alias(c) for c, m in more.items()])


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the byte-level and the piece tokenizer over all documents and score every document's links."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = read_tokenizers(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    aligned = written(align(documents, tokenizers, keep=["doc_id"]).withColumn("row", F.monotonically_increasing_id()), "alignment")
    pairs = written(count_pairs(aligned, _vocabulary_size(tokenizers)), "pairs")
    return score_links(aligned, pairs, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def _vocabulary_size(tokenizers: Tokenizers) -> int:
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_proto=tokenizers[1]).get_piece_size()
