"""Language identification: multinomial naive Bayes over hashed character trigrams.

Spark counts the trigrams of labelled texts per language. The smoothed log-probabilities form one
small matrix that is broadcast, and batches of texts are scored by array look-ups.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from eventlens.llm.textbatch import append_columns, filter_rows, slices, text_bytes
from eventlens.session import ship_code

UNDETERMINED = "und"
BUCKETS = 1 << 16
SMOOTHING = 0.5
SHORT = 100
"""In texts of fewer trigrams, chance moves the fit more than their content does."""
LEAST_SPREAD = 0.35
"""Texts of one source resemble each other more than they do the rest of their language."""


class LanguageModel(NamedTuple):
    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray
    """One row per trigram bucket, one column per language."""
    total: np.ndarray
    """Smoothed count of all trigrams of each language."""


class Fit(NamedTuple):
    """How well texts of each language fit the model: the mean log-probability of their plain
    trigrams, each in the known language it is likeliest in, so that texts may mix known languages."""

    mean: np.ndarray
    spread: np.ndarray
    """Standard deviation among long texts; both have one value per language."""


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its lower-case form where that is one character; is it a letter."""
    chars = [chr(i) for i in range(0x110000)]
    lower = np.arange(0x110000, dtype=np.uint32)
    for i, c in enumerate(chars[:0x2000]):
        if len(c.lower()) == 1:
            lower[i] = ord(c.lower())
    return lower, np.fromiter((c.isalpha() for c in chars), bool, 0x110000)


def _trigrams(texts: pa.Array, buckets: int, plain: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of every trigram, and whether each text has a letter.

    ``plain`` leaves out trigrams with ASCII digits or marks, which numbers, keys and addresses hold
    in any language.
    """
    data, offsets = text_bytes(texts)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    lower, is_letter = _letters()
    letters = np.concatenate([[0], np.cumsum(is_letter[points])])
    folded = lower[points]
    row = np.repeat(np.arange(len(texts)), np.diff(starts))
    if len(folded) < 3:
        return row[:0], folded[:0], letters[starts[1:]] > letters[starts[:-1]]
    hashed = (folded[:-2] * np.uint32(0x9E3779B1) ^ folded[1:-1] * np.uint32(0x85EBCA77)
              ^ folded[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    inside = row[:-2] == row[2:]
    if plain:
        ordinary = is_letter[points] | (points >= 128) | (points <= 32)
        inside &= ordinary[:-2] & ordinary[1:-1] & ordinary[2:]
    bucket = (hashed >> np.uint32(15)) & np.uint32(buckets - 1)
    return row[:-2][inside], bucket[inside], letters[starts[1:]] > letters[starts[:-1]]


def train(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Fit the model on all rows with a non-null language.

    Counts are summed by Spark; only the (language, bucket) totals reach the driver. The matrix
    takes 256 KB per language. An empty table
    gives a model without languages, which leaves every text undetermined.
    """
    spark = labelled.sparkSession
    ship_code(spark)
    rows = labelled.select(F.col(language).alias("lang"), F.col(text).alias("text")).where("lang is not null")
    texts_per_language = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(texts_per_language)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((1, 0)), np.zeros(0))
    buckets = BUCKETS
    number = {name: i for i, name in enumerate(languages)}

    def count(batches):
        totals = np.zeros(len(languages) * buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                row, bucket, _ = _trigrams(part["text"], buckets)
                column = np.array([number[name] for name in part["lang"].to_pylist()], np.int64)
                totals += np.bincount(column[row] * buckets + bucket, minlength=len(totals))
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], names=["cell", "n"])

    cells = (rows.mapInArrow(count, StructType([StructField("cell", LongType()), StructField("n", LongType())]))
             .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(len(languages) * buckets)
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    counts = counts.reshape(len(languages), buckets).T + SMOOTHING
    prior = np.array([texts_per_language[name] for name in languages], float)
    return LanguageModel(languages, np.log(prior / prior.sum()),
                         np.log(counts / counts.sum(axis=0)).astype(np.float32), counts.sum(axis=0))


def learn_fit(labelled: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang") -> Fit:
    """Measure how well the texts that trained the model fit it.

    Each text is scored without its own trigrams, so it counts as a new one. Only sums per language
    reach the driver. The fewer texts a language has, the wider its spread is taken to be.
    """
    spark = labelled.sparkSession
    ship_code(spark)
    shared, languages = spark.sparkContext.broadcast(model), len(model.languages)
    number = {name: i for i, name in enumerate(model.languages)}
    rows = labelled.select(F.col(language).alias("lang"), F.col(text).alias("text")).where("lang is not null")
    names = ["texts", "weight", "fit", "square"]

    def measure(batches):
        log_probability, total = shared.value.log_probability, shared.value.total
        buckets = len(log_probability)
        sums = np.zeros((len(names), languages))
        for batch in batches:
            for part in slices(batch, "text"):
                row, bucket, _ = _trigrams(part["text"], buckets, plain=True)
                label = np.array([number[name] for name in part["lang"].to_pylist()], np.int64)
                size = np.bincount(row, minlength=len(label))
                cell, own = np.unique(row * buckets + bucket, return_counts=True)
                row, bucket = cell // buckets, cell % buckets
                others = np.exp(log_probability[bucket, label[row]].astype(float)) * total[label[row]] - own
                likeliest = np.log(np.maximum(others, SMOOTHING) / (total[label] - size)[row])
                for k in range(languages):
                    foreign = label[row] != k
                    likeliest[foreign] = np.maximum(likeliest[foreign], log_probability[bucket[foreign], k])
                fit = np.bincount(row, own * likeliest, len(label)) / np.maximum(size, 1)
                weight = size / (size + SHORT)
                for k, values in enumerate((size > 0, weight, weight * fit, weight * fit ** 2)):
                    sums[k] += np.bincount(label, values, languages)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(languages)), *map(pa.array, sums)], names=["language", *names])

    schema = StructType([StructField("language", LongType()), *[StructField(c, DoubleType()) for c in names]])
    summed = rows.mapInArrow(measure, schema).groupBy("language").agg(*[F.sum(c).alias(c) for c in names]).toArrow()
    sums = np.zeros((len(names), languages))
    sums[:, summed["language"].to_numpy()] = [summed[c].to_numpy() for c in names]
    texts, weight, fit, square = sums
    mean = fit / np.where(weight > 0, weight, 1)
    spread = np.sqrt((np.maximum(square - weight * mean ** 2, 0) + 1) / np.maximum(texts, 1))
    return Fit(mean, np.maximum(spread, LEAST_SPREAD))


def _totals(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of every text in each language, and whether the text has a letter."""
    row, bucket, has_letter = _trigrams(texts, len(model.log_probability))
    return np.stack([np.bincount(row, model.log_probability[:, k][bucket], len(texts))
                     for k in range(len(model.languages))], axis=1) + model.log_prior, has_letter


def _posterior(totals: np.ndarray) -> np.ndarray:
    """Probability of the best language, given that it is one of these."""
    return 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)


def _predict(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and posterior probability of every text."""
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    totals, has_letter = _totals(model, texts)
    names = [model.languages[best] if ok else UNDETERMINED for best, ok in zip(totals.argmax(axis=1), has_letter)]
    return names, np.where(has_letter, _posterior(totals), 0.0)


def _is_known(model: LanguageModel, likeliest: np.ndarray, usual: Fit, texts: pa.Array, least_score: float,
              margin: float) -> np.ndarray:
    if not model.languages:
        return np.zeros(len(texts), bool)
    totals, has_letter = _totals(model, texts)
    best = totals.argmax(axis=1)
    row, bucket, _ = _trigrams(texts, len(model.log_probability), plain=True)
    size = np.bincount(row, minlength=len(texts))
    some = np.maximum(size, 1)
    fit = np.bincount(row, likeliest[bucket], len(texts)) / some
    least = usual.mean[best] - margin * usual.spread[best] * np.sqrt(1 + SHORT / some)
    return has_letter & (_posterior(totals) >= least_score) & ((fit >= least) | (size == 0))


def identify(df: DataFrame, model: LanguageModel, text: str = "text",
             keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the posterior probability of that language (0 to 1).

    Only the text decides. A null text, or one without a letter, is ``und`` with score 0; so is
    every text if the model knows no language. Texts shorter than a trigram get the most frequent
    language. Ties go to the alphabetically first language. Input columns of the same names are
    replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        names, score = _predict(shared.value, texts)
        return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(score)}

    return append_columns(df, text, compute, [StructField("lang_pred", StringType(), False),
                                              StructField("score", DoubleType(), False)], keep)


def keep_identified(documents: DataFrame, model: LanguageModel, usual: Fit, least_score: float = 0.5,
                    margin: float = 6.0, text: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text is in a language the model knows.

    The best language must have at least this probability among the known ones, and the text may
    fit at most ``margin`` standard deviations worse than is ``usual`` in it for texts of that length.
    Texts in other languages and letter junk fail that, however clearly one known language is the
    least unlikely.
    """
    likeliest = model.log_probability.max(axis=1, initial=-np.inf)
    shared = documents.sparkSession.sparkContext.broadcast((model, likeliest, usual))
    return filter_rows(documents, text, lambda texts: _is_known(*shared.value, texts, least_score, margin))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model that has not seen a third of them.

    ``held_out`` marks the documents left out of training, chosen by a checksum of their id, so
    accuracy can be measured on them.
    """
    documents = (spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
                 .withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))))
    model = train(documents.where(~F.col("held_out")))
    return identify(documents, model, keep=["doc_id", "held_out"])
