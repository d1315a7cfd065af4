"""Vector codes against a plain version, on small vectors made up for the test."""

import hashlib
import math
import random

import numpy as np
import pytest

from eventlens.llm import vector_codes


def plain(rows, parts=4, entries=256, rounds=4):
    """Rows as (id, code, error, label sum, digest), one component at a time."""
    kept = sorted((i, v, label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    whole = [[math.floor(1024 * x) for x in v] for _, v, _ in kept]
    size = len(whole[0]) // parts
    cut = [[v[p * size:(p + 1) * size] for p in range(parts)] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        moved = []
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for v in cut:
                own[nearest(book, v[p])[1]].append(v[p])
            moved.append([[sum(c) // len(c) for c in zip(*group)] if group else entry for group, entry in zip(own, book)])
        books = moved
    found = [[nearest(book, part) for book, part in zip(books, v)] for v in cut]
    errors = [sum(d for d, _ in f) for f in found]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return [(i, "".join(f"{k:02x}" for _, k in f), e, sum(x for x, (_, _, other) in zip(errors, kept) if other == label), digest)
            for (i, _, label), f, e in zip(kept, found, errors)]


def table(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


@pytest.mark.parametrize("n, repeats", [(400, 30), (7, 0)])
def test_codes_equal_a_plain_version(spark, tmp_path, n, repeats):
    rng = random.Random(n)
    centres = [[rng.gauss(0, 0.2) for _ in range(8)] for _ in range(5)]
    rows = [(i, [float(np.float32(c + rng.gauss(0, 0.02))) for c in rng.choice(centres)], rng.choice([1, 2, None])) for i in range(n)]
    rows += [(n + i, rows[3][1], 1) for i in range(repeats)]
    odd = [(-1, None, 1), (-2, [0.5] * 7 + [None], 1), (-3, [math.nan] * 8, 2), (-4, [math.inf] * 8, 2), (-5, [], None)]
    got = vector_codes.compressed_embeddings(spark, table(spark, tmp_path, rows + odd)).orderBy("vec_id").collect()
    assert [tuple(r) for r in got] == plain(rows + odd)


def test_empty_table_and_extreme_components(spark, tmp_path):
    assert vector_codes.compressed_embeddings(spark, table(spark, tmp_path / "a", [(1, None, 1)])).count() == 0
    rows = [(1, [1e30] * 4, 1), (2, [-1e30] * 4, 1), (3, [0.0] * 4, 1)]
    assert [r.code for r in vector_codes.compressed_embeddings(spark, table(spark, tmp_path / "b", rows)).orderBy("vec_id").collect()] == \
        ["00000000", "01010101", "02020202"]


def test_remembered_cells_give_the_nearest_entry():
    rng = np.random.default_rng(3)
    entries = rng.integers(-300, 300, (64, 4))
    finder = vector_codes.NearestEntries(np.concatenate([entries, entries[:5]]))
    parts = rng.integers(-400, 400, (5000, 4))
    distance = ((parts[:, None] - finder.entries) ** 2).sum(axis=2)
    for finder.width in (1, 40, 500):
        finder.candidates.clear()
        entry, error = finder.find(parts)
        assert (entry == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()
