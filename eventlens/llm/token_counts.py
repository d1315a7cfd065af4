"""Token counts of whole texts, with a shortcut for words that are one token.

A piece vocabulary marks the start of a word with a space sign that stands only at the front of
its pieces, so no merge crosses a space and a text's count is the sum over its words. Which
vocabulary strings encode alone as one token is established once, before the job starts; words
found in that table count as one, and only the others go through the tokenizer's merges.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from eventlens.llm.textbatch import append_columns

SPACE_SIGN = "▁"
REMEMBERED_WORDS = 500_000
LONGEST_REMEMBERED = 64


def single_token_words(model: bytes) -> frozenset[str]:
    """The vocabulary's strings that, as a word of their own, encode as exactly one token.

    Raises ValueError for a vocabulary whose pieces hold a space sign after another character:
    its merges cross spaces, so texts cannot be counted word by word.
    """
    from sentencepiece import SentencePieceProcessor
    processor = SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(SPACE_SIGN in piece.lstrip(SPACE_SIGN) for piece in pieces):
        raise ValueError("the vocabulary has pieces that span a space")
    words = [p[1:] for p in pieces if p[:1] == SPACE_SIGN and p[1:2] not in ("", SPACE_SIGN)]
    return frozenset(w for w, ids in zip(words, processor.encode(words)) if len(ids) == 1)


class WordCounter(dict):
    """Tokens per word, asked from the tokenizer when a word is first met.

    Memory is bounded: beyond ``REMEMBERED_WORDS`` entries, and for very long words, the
    tokenizer is asked each time.
    """

    def __init__(self, model: bytes, single: frozenset[str]):
        from sentencepiece import SentencePieceProcessor
        super().__init__(dict.fromkeys(single, 1))
        self[""] = 1  # a space with no word after it
        self.encode = SentencePieceProcessor(model_proto=model).encode

    def __missing__(self, word: str) -> int:
        count = len(self.encode(word))
        if len(self) < REMEMBERED_WORDS and len(word) <= LONGEST_REMEMBERED:
            self[word] = count
        return count

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = text.replace(SPACE_SIGN, " ")
        if text[0] == " " or "  " in text:  # spaces before a word may merge with it
            return sum(map(self.__getitem__, re.findall(" ( *[^ ]*)", f" {text}")))
        return sum(map(self.__getitem__, text.split(" ")))


@lru_cache(maxsize=2)
def _counter(model: bytes, single: frozenset[str]) -> WordCounter:
    """One counter per Python worker, so that words stay remembered between batches."""
    return WordCounter(model, single)


def count_tokens(df: DataFrame, model_file: str, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens``: the tokens of each whole text, without begin and end tokens.

    ``model_file`` is a sentencepiece model, read here and sent to the executors. The count equals
    the tokenizer's own for every text. A null or empty text has 0 tokens; repeated rows are
    counted each; an input column named ``n_tokens`` is replaced. ``keep`` limits the input
    columns that are returned.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    shared = df.sparkSession.sparkContext.broadcast((model, single_token_words(model)))

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        count = _counter(*shared.value).count
        return {"n_tokens": pa.array([count(t) for t in texts.to_pylist()], pa.int64())}

    return append_columns(df, text, compute, [StructField("n_tokens", LongType(), False)], keep)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(documents, f"{folder}/piece_bpe_32k.model", keep=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
