"""Single inputs that are long in one respect, made up for the tests, take seconds."""

import hashlib
import time

import pytest
from pyspark.sql import functions as F

from eventlens.llm import chat, personal_data, secret_scan

LIMIT = 60


@pytest.fixture(autouse=True)
def in_time():
    start = time.monotonic()
    yield
    assert time.monotonic() - start < LIMIT


def test_a_million_digits():
    digits = "7" * 1_000_000
    assert personal_data.pattern_spans(digits + ".1.2.3 10.0.0.1") == [(1_000_007, 1_000_015, "ip")]
    assert len(personal_data.pattern_spans("1." * 200_000)) == 50_000


def test_many_findings_in_one_text(spark):
    n = 100_000
    text = spark.range(1).select(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.lit("token=abcdef")), " ").alias("text"))
    found = text.select(secret_scan.find_secrets(F.col("text")).alias("f")).select(F.size("f"), F.get("f", F.lit(n - 1))).first()
    assert found[0] == n and (found[1].start, found[1].end) == (13 * (n - 1), 13 * n - 1)


def test_a_conversation_of_many_turns(spark):
    n = 100_000
    rows = spark.range(n).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.expr("if(id % 2 = 0, 'user', 'assistant')").alias("role"),
                                 F.concat(F.lit("</turn> é "), F.col("id")).alias("text"))
    got = chat.conversation_report(rows).first()
    learned = "".join(f"</turn> é {i}" for i in range(1, n, 2))
    assert (got.n_turns, got.loss_chars) == (n, len(learned))
    assert got.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_local_phone_numbers_are_found(spark):
    """Spellings without a country code, which no pattern has; numbers that are none stay."""
    texts = ["please call (415) 733-2104 today", "phone 415-733-2104, thanks", "Invoice 2023-00918273 of 14.02.2023", "It took 19 283 746 steps"]
    empty = spark.createDataFrame([], "text string, spans array<struct<start:int,end:int,kind:string>>")
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "i int, text string"), personal_data.train_tagger(empty))
    assert {r.i: [texts[r.i][f.start:f.end] for f in r.findings] for r in found.collect()} == \
        {0: ["(415) 733-2104"], 1: ["415-733-2104"], 2: [], 3: []}
