"""Personal data: patterns with checksums, and a linear-chain conditional random field.

The field labels words from their shapes (``+9 (999) 999-9999``) and those of their neighbours. It
is trained here from a small labelled table and finds what the patterns miss, such as phone numbers
without a country code. Only words with a digit or an at sign, and the words beside them, can be
part of what it looks for, so only those runs of words are decoded, in batches.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from eventlens.llm.textbatch import append_columns, text_bytes, words

KINDS = ("email", "ip", "card", "phone")
TAGS = ["O", *[f"{part}-{kind}" for kind in KINDS for part in "BI"]]
FINDING = StructType([StructField("start", IntegerType(), False), StructField("rank", IntegerType(), False),
                      StructField("end", IntegerType(), False), StructField("kind", StringType(), False),
                      StructField("by_pattern", BooleanType(), False)])

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DIGIT = re.compile("[0-9]")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile("[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost e-mail addresses: each starts as far before its at sign as the last one allows."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            yield start, free, "email"
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, card numbers and international phone numbers in a text."""
    spans = list(_emails(text)) if "@" in text else []
    if DIGIT.search(text):
        spans += [(*m.span(), "ip") for m in ADDRESS.finditer(text)
                  if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split("."))]
        for match in CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((*match.span(), "card"))
        if "+" in text:
            spans += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return spans


class Runs(NamedTuple):
    """Runs of words worth decoding: per word its row, place and text; per run first and length."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: list[str]
    first: np.ndarray
    length: np.ndarray


def _candidate_runs(texts: pa.Array) -> Runs:
    found = words(texts, lower=False)
    data, offsets = text_bytes(texts)
    marked = np.concatenate([[0], np.cumsum(((data >= 48) & (data < 58)) | (data == 64))])
    core = marked[found.end] > marked[found.start]
    same = found.row[1:] == found.row[:-1]
    near = core.copy()
    near[1:] |= core[:-1] & same
    near[:-1] |= core[1:] & same
    pick = np.flatnonzero(near)
    begins = np.ones(len(pick), bool)
    begins[1:] = (np.diff(pick) > 1) | (found.row[pick[1:]] != found.row[pick[:-1]])
    first = np.flatnonzero(begins)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    row, start, end = found.row[pick], found.start[pick], found.end[pick]
    text = [data[a:b].tobytes().decode("utf-8") for a, b in zip(start, end)]
    base = points[offsets[row]]
    return Runs(row, points[start] - base, points[end] - base, text, first, np.diff(np.append(first, len(pick))))


FEATURE_BITS = 15
FEATURES_PER_WORD = 7
_SHAPE = {**dict.fromkeys(map(ord, "0123456789"), "9"), **dict.fromkeys(range(97, 123), "a"), **dict.fromkeys(range(65, 91), "A")}


def _features(runs: Runs) -> np.ndarray:
    """Hashed features of every word: its own shape and digits, and the shapes beside it."""
    shapes = [re.sub(r"(.)\1{4,}", r"\1\1\1\1\1", word.translate(_SHAPE)) for word in runs.text]
    last = set((runs.first + runs.length - 1).tolist())
    opening = set(runs.first.tolist())
    out = np.empty((len(shapes), FEATURES_PER_WORD), np.int64)
    for i, (word, shape) in enumerate(zip(runs.text, shapes)):
        digits = "".join(DIGIT.findall(word))
        before = "" if i in opening else shapes[i - 1]
        after = "" if i in last else shapes[i + 1]
        named = (f"shape {shape}", f"digits {len(digits)}", f"before {before}", f"after {after}",
                 f"edges {shape[:1]}{shape[-1:]}", f"marks {''.join(sorted(set(shape)))}",
                 f"checksum {12 <= len(digits) <= 19 and passes_luhn(digits)}")
        out[i] = [zlib.crc32(name.encode()) >> (32 - FEATURE_BITS) for name in named]
    return out


class Tagger(NamedTuple):
    """Weights of the conditional random field."""

    emission: np.ndarray
    transition: np.ndarray
    begin: np.ndarray


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit_tagger(features: np.ndarray, tags: np.ndarray, first: np.ndarray, length: np.ndarray,
               steps: int = 60, rate: float = 0.5, penalty: float = 1e-3) -> Tagger:
    """Maximise the conditional likelihood of tagged runs by adaptive gradient steps."""
    k, size = len(TAGS), 1 << FEATURE_BITS
    weights = [np.zeros((size, k)), np.zeros((k, k)), np.zeros(k)]
    if not len(first):
        return Tagger(*weights)
    seen = [np.full_like(w, 1e-8) for w in weights]
    longest = int(length.max())
    at = np.minimum(first[:, None] + np.arange(longest), len(tags) - 1)
    inside = np.arange(longest) < length[:, None]
    gold = np.eye(k)[tags]
    observed = np.zeros((k, k))
    follows = inside[:, 1:]
    np.add.at(observed, (tags[at[:, :-1]][follows], tags[at[:, 1:]][follows]), 1)
    for _ in range(steps):
        emission, transition, begin = weights
        score = emission[features].sum(axis=1)[at]
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0] + begin
        for t in range(1, longest):
            moved = _log_sum(forward[:, t - 1, :, None] + transition, 1) + score[:, t]
            forward[:, t] = np.where(inside[:, t, None], moved, forward[:, t - 1])
        total = _log_sum(forward[:, -1], 1)
        expected = np.zeros((k, k))
        for t in range(longest - 2, -1, -1):
            ahead = score[:, t + 1] + backward[:, t + 1]
            moved = _log_sum(transition + ahead[:, None, :], 2)
            backward[:, t] = np.where(inside[:, t + 1, None], moved, 0)
            pair = np.exp(forward[:, t, :, None] + transition + ahead[:, None, :] - total[:, None, None])
            expected += pair[inside[:, t + 1]].sum(axis=0)
        chance = np.zeros((len(tags), k))
        chance[at[inside]] = np.exp(forward + backward - total[:, None, None])[inside]
        excess = chance - gold
        pulled = np.stack([np.bincount(features.ravel(), np.repeat(excess[:, j], features.shape[1]), size)
                           for j in range(k)], axis=1)
        slopes = [pulled, expected - observed, excess[first].sum(axis=0)]
        for weight, slope, past in zip(weights, slopes, seen):
            slope = slope / len(first) + penalty * weight
            past += slope ** 2
            weight -= rate * slope / np.sqrt(past)
    return Tagger(*weights)


def decode(model: Tagger, features: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The most probable tag of every word: Viterbi over all runs at once, longest first."""
    tags = np.zeros(len(features), np.int64)
    if not len(first):
        return tags
    emission = model.emission[features].sum(axis=1)
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    longer = [int(np.searchsorted(-length, -t, side="left")) for t in range(int(length[0]))]  # runs with a word t
    back = np.zeros(emission.shape, np.int8)
    score = emission[first] + model.begin
    for t in range(1, len(longer)):
        n = longer[t]
        moved = score[:n, :, None] + model.transition
        back[first[:n] + t] = moved.argmax(axis=1)
        score[:n] = moved.max(axis=1) + emission[first[:n] + t]
    best = score.argmax(axis=1)
    for t in range(len(longer) - 1, 0, -1):
        n = longer[t]
        tags[first[:n] + t] = best[:n]
        best[:n] = back[first[:n] + t, best[:n]]
    tags[first] = best
    return tags


def _tags(runs: Runs, spans: list[list[Span]]) -> np.ndarray:
    """Tag of each word under labelled spans."""
    tags = np.zeros(len(runs.text), np.int64)
    for i, (row, start, end) in enumerate(zip(runs.row, runs.start, runs.end)):
        for a, b, kind in spans[row]:
            if start < b and a < end:
                tags[i] = TAGS.index(f"{'I' if a < start else 'B'}-{kind}")
    return tags


EXAMPLES = [
    # Made-up sentences: what to find stands in brackets behind its kind; every digit is replaced by random ones.
    "You can call [phone (555) 010-9999] after six.", "Office: [phone 555-010-9999], room 12", "tel [phone 030 5550199] or by post",
    "Ring me on [phone 0555 010 999] tomorrow", "Phone: [phone (0555) 010999]", "my number is [phone 555.010.9999]",
    "fax [phone 01 55 50 10 99], second floor", "mobile [phone 0555-0109999].", "contact [phone 555 010 9999] for help",
    "Invoice 2024-00123456 of 12.03.2024", "The total was 1 234 567.89 in 2023", "order no. 5550109999 was shipped on 2024-05-17",
    "Version 10.4.12 needs build 20240517", "pages 120-135 of volume 12", "ISBN 978-3-16-148410-0 in 2 editions",
    "It took 12 345 678 steps", "between 1914-1918 and 1939-1945", "measured 0.123456789 and 12345678 twice", "at 12:30:15 on 17/05/2024",
]


def _example_rows(repeats: int, seed: int = 1) -> tuple[list[str], list[list[Span]]]:
    """The examples in several versions, with their spans."""
    draw, texts, spans = random.Random(seed), [], []
    for example in EXAMPLES * repeats:
        text, found = "", []
        for plain, kind, value in re.findall(r"([^\[]*)(?:\[([a-z]+) ([^\]]*)\])?", example):
            text += plain
            if kind:
                found.append((len(text), len(text) + len(value), kind))
                text += value
        texts.append(DIGIT.sub(lambda _: draw.choice("0123456789"), text))
        spans.append(found)
    return texts, spans


def train_tagger(labelled: DataFrame, most_rows: int = 4000, longest_run: int = 24, repeats: int = 20) -> Tagger:
    """Fit the field on ``EXAMPLES``, each in ``repeats`` versions, and on at most ``most_rows`` rows
    of ``text`` and ``spans`` (start, end, kind).

    The rows may be labelled by patterns, so a run of theirs with seven or more digits outside all
    spans teaches nothing: it may be personal data that the patterns miss. Nor do runs of more than
    ``longest_run`` words.
    """
    rows = labelled.select("text", "spans").limit(most_rows).toArrow()
    texts, spans = _example_rows(repeats)
    own = len(texts)
    texts += rows["text"].to_pylist()
    spans += [[(s["start"], s["end"], s["kind"]) for s in found or []] for found in rows["spans"].to_pylist()]
    runs = _candidate_runs(pa.array(texts, pa.string()))
    tags = _tags(runs, spans)
    digits = np.where(tags == 0, [len(DIGIT.findall(word)) for word in runs.text], 0)
    open_digits = np.add.reduceat(digits, runs.first) if len(runs.first) else digits
    taught = (runs.length <= longest_run) & ((open_digits < 7) | (runs.row[runs.first] < own))
    return fit_tagger(_features(runs), tags, runs.first[taught], runs.length[taught])


def _tagged_spans(runs: Runs, tags: np.ndarray) -> Iterator[tuple[int, Span]]:
    """Row and span of each tagged stretch, without the punctuation around it."""
    ends = set((runs.first + runs.length).tolist())
    i = 0
    while i < len(tags):
        j = i + 1
        if tags[i]:
            kind = TAGS[tags[i]][2:]
            while j < len(tags) and j not in ends and TAGS[tags[j]] == f"I-{kind}":
                j += 1
            left = len(runs.text[i]) - len(runs.text[i].lstrip("\"'<[{,;:.="))
            right = len(runs.text[j - 1]) - len(runs.text[j - 1].rstrip("\"'>]},;:.!?="))
            if runs.start[i] + left < runs.end[j - 1] - right:
                yield int(runs.row[i]), (int(runs.start[i]) + left, int(runs.end[j - 1]) - right, kind)
        i = j


def find_personal_data(df: DataFrame, tagger: Tagger, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``findings``: places of personal data, by start (code points, end exclusive).

    All pattern matches are kept; what the tagger finds is added where it overlaps none of them.
    Null and empty texts have no findings. A column already named ``findings`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(tagger)
    rank = {kind: i for i, kind in enumerate(KINDS)}

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        found = [[(a, rank[kind], b, kind, True) for a, b, kind in pattern_spans(t or "")] for t in texts.to_pylist()]
        runs = _candidate_runs(texts)
        by_row: dict[int, list[tuple]] = {}
        for row, (a, b, kind) in _tagged_spans(runs, decode(shared.value, _features(runs), runs.first, runs.length)):
            by_row.setdefault(row, []).append((a, rank[kind], b, kind, False))
        for row, added in by_row.items():
            found[row] = _merge(found[row], added)
        names = FINDING.names
        return {"findings": pa.array([[dict(zip(names, f)) for f in sorted(row)] for row in found], ARROW_FINDINGS)}

    return append_columns(df, text, compute, [StructField("findings", ArrayType(FINDING, False), False)], keep)


ARROW_FINDINGS = pa.list_(pa.field("element", pa.struct([
    pa.field("start", pa.int32(), False), pa.field("rank", pa.int32(), False), pa.field("end", pa.int32(), False),
    pa.field("kind", pa.string(), False), pa.field("by_pattern", pa.bool_(), False)]), False))


def _merge(patterns: list[tuple], added: list[tuple]) -> list[tuple]:
    """Pattern findings and the added ones that overlap none of them."""
    taken = sorted((a, b) for a, _, b, *_ in patterns)
    starts = np.array([a for a, _ in taken], np.int64)
    reach = np.maximum.accumulate(np.array([b for _, b in taken], np.int64)) if taken else starts
    free = []
    for finding in added:
        before = int(np.searchsorted(starts, finding[2])) - 1
        if before < 0 or reach[before] <= finding[0]:
            free.append(finding)
    return patterns + free


def label_by_patterns(documents: DataFrame, rows: int, text: str = "text", longest: int = 20_000) -> DataFrame:
    """About ``rows`` documents, picked by a hash of the row, with their pattern matches as labels.
    Texts of more than ``longest`` characters are not picked.

    Each phone number and card is also taught in other spellings: phones without the country code,
    cards in groups of four.
    """
    documents = documents.where(F.length(text) <= longest)
    total = max(1, documents.count())
    picked = documents.where(F.pmod(F.xxhash64(*documents.columns), F.lit(total)) < rows).select(text)
    fields = [StructField("text", StringType(), False), StructField("spans", ArrayType(SPAN, False), False)]

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        plain = [t or "" for t in texts.to_pylist()]
        labelled = [respell(t, pattern_spans(t), zlib.crc32(t.encode())) for t in plain]
        return {"text": pa.array([t for t, _ in labelled], pa.string()),
                "spans": pa.array([[dict(zip(SPAN.names, s)) for s in spans] for _, spans in labelled], ARROW_SPANS)}

    return append_columns(picked, text, compute, fields, [])


SPAN = StructType([StructField("start", IntegerType(), False), StructField("end", IntegerType(), False),
                   StructField("kind", StringType(), False)])
ARROW_SPANS = pa.list_(pa.field("element", pa.struct([
    pa.field("start", pa.int32(), False), pa.field("end", pa.int32(), False), pa.field("kind", pa.string(), False)]), False))


def respell(text: str, spans: list[Span], turn: int) -> tuple[str, list[Span]]:
    """Write every other text's phones and cards in another spelling, and move the spans along."""
    if turn % 2 == 0:
        return text, spans
    out, moved, at = [], [], 0
    for start, end, kind in sorted(spans):
        if start < at:
            continue
        value = text[start:end]
        if kind == "phone":
            value = re.sub(r"^\+[0-9]+[ .-]", "", value)
        elif kind == "card":
            value = " ".join(re.findall("[0-9]{1,4}", value))
        out.append(text[at:start])
        begin = sum(map(len, out))
        out.append(value)
        moved.append((begin, begin + len(value), kind))
        at = end
    return "".join([*out, text[at:]]), moved


def spans_text(findings: Column) -> Column:
    """Findings as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str, training_rows: int = 4000) -> DataFrame:
    """Personal data in every document: pattern matches by kind, and all places.

    The tagger learns from its examples and about ``training_rows`` documents labelled by the patterns.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    tagger = train_tagger(label_by_patterns(documents, training_rows), training_rows)
    found = find_personal_data(documents, tagger, keep=["doc_id"])
    base = F.filter("findings", lambda f: f["by_pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["by_pattern"] & (f["kind"] == kind))).cast("long")

    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("findings")).alias("spans"))
