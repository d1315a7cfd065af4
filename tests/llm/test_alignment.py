"""Alignment of two tokenizers against a plain version, on small texts made up for the test."""

import collections
import hashlib
import os
import random

import pytest

from eventlens.llm import alignment

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
FILES = f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model"


def random_texts():
    rng = random.Random(5)
    alphabet = list("abe  \n\t.,'s0123-é漢ñ  　\u0085﻿😀́<|>")
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(400)]
    return [*texts, None, "", " ", "  ", "a", "a", "▁", "a ▁b c", "<s> </s>", "<|endoftext|>", "<0x41>", "\x00 a\x00", "it's  we'll ",
            "word " * 300, "ab" * 3000, " lead and trail  "]


def plain(texts):
    """The same rows, worked out token by token with the tokenizers themselves."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    sign = alignment._byte_of_sign()
    rows, links, count = [], [], collections.Counter()
    for text in texts:
        ids, ends = [[], []], [[], []]
        if text:
            ids = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)]
            spelled = [[bytes(sign[c] for c in first.id_to_token(i)) for i in ids[0]],
                       [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                        for i in ids[1] for p in [second.id_to_piece(i)]]]
            if any(b"".join(side) != (" " + text).encode() for side in spelled):
                ids = [[], []]
            else:
                ends = [[sum(map(len, side[:k + 1])) for k in range(len(side))] for side in spelled]
        both = sorted(set(ends[0]) & set(ends[1]))
        groups, pairs, last = [], [], 0
        for end in both:
            groups.append("|".join(",".join(str(i) for i, e in zip(*side) if last < e <= end) for side in zip(ids, ends)))
            pairs.append((ids[0][ends[0].index(end)], ids[1][ends[1].index(end)]))
            last = end
        text_of_groups = ";".join(groups)
        rows.append([len(ids[0]), len(ids[1]), len(groups), hashlib.sha256(text_of_groups.encode()).hexdigest() if groups else ""])
        links.append(pairs)
        count.update(pairs)
    highest = collections.Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    return [(*row, sum(count[p] == highest[p[1]] for p in own), sum(count[p] for p in own)) for row, own in zip(rows, links)]


@pytest.mark.parametrize("share, kept", [(1 << 20, 1 << 22), (50, 10)])
def test_counts_groups_and_links(spark, monkeypatch, share, kept):
    """Also where most pairs are too rare to be broadcast and tasks pass on their counts early."""
    monkeypatch.setattr(alignment, "COMMON_SHARE", share)
    monkeypatch.setattr(alignment, "PAIRS_IN_MEMORY", kept)
    texts = random_texts()
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(3)
    aligned = alignment.align(rows, alignment.read_tokenizers(*FILES), keep=["doc_id", "n_a"])
    pairs = alignment.count_pairs(aligned, 32_000)
    got = alignment.score_links(aligned, pairs, "doc_id").orderBy("doc_id")
    columns = ["n_a", "n_b", "n_groups", "groups_sha256", "n_best", "count_sum"]
    assert [tuple(r) for r in got.select(*columns).collect()] == plain(texts)


def test_long_text_in_parts_equals_the_whole(monkeypatch):
    tokens = alignment.PairedTokens(alignment.read_tokenizers(*FILES))
    text = "Some  words, repeated é and\nso on 12 " * 50
    whole = alignment.align_batch(tokens, alignment.pa.array([text]))
    monkeypatch.setattr(alignment, "SLICE_BYTES", 100)
    parts = alignment._align_long(tokens, text)
    assert parts["groups_sha256"] == [hashlib.sha256(whole.groups[0]).hexdigest()]
    assert parts["links"] == [whole.codes.tobytes()] and parts["n_a"][0] == whole.tokens[0][0]
    assert alignment._align_long(tokens, text + "▁")["n_b"] == [0]


def test_job_over_an_empty_and_a_small_table(spark, tmp_path):
    texts = ["a b", None, "a b c", "a b"]
    for name, rows in (("empty", []), ("small", list(enumerate(texts)))):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
    assert alignment.document_alignment(spark, f"{tmp_path}/empty").count() == 0
    got = alignment.document_alignment(spark, f"{tmp_path}/small").orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b, r.n_groups, r.groups_sha256, r.n_best, r.count_sum) for r in got] == plain(texts)
    assert all(r.n_links == r.n_groups for r in got)
