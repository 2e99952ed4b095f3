import math
import random

import numpy as np
import pytest

import sparkfolio.llm.topk as topk

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, queries, k):
    fine = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in queries:
        if q in fine:
            scores = [(-sum(a * b for a, b in zip(fine[q], v)), i) for i, v in fine.items() if i != q and len(v) == len(fine[q])]
            out += [(q, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("batch, queries", [(10_000, 16_384), (90, 20)])
def test_equals_brute_force(spark, monkeypatch, batch, queries):
    monkeypatch.setattr(topk, "QUERIES", queries)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    rng = random.Random(1)
    exact = lambda: rng.choice([-0.5, -0.25, 0.0, 0.125, 0.5])  # few values, hence many ties
    rows = [(i, [exact() for _ in range(6)], 0) for i in range(300)]
    rows += [(i, [rng.gauss(0, 0.2) for _ in range(6)], 0) for i in range(300, 500)]
    rows = [(i, [float(__import__("struct").unpack("f", __import__("struct").pack("f", x))[0]) for x in v], n) for i, v, n in rows]
    rows += [(500, None, 0), (510, [None] * 6, 0), (520, [float("nan")] * 6, 0), (530, [float("inf")] * 6, 0), (540, [1.0, 2.0], 0), (None, [0.5] * 6, 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    queries = df.filter("vec_id % 10 = 0")
    found = sorted(map(tuple, topk.nearest_vectors(df, queries, k=10).collect()))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == brute_force(rows, [i for i, _, _ in rows if i is not None and i % 10 == 0], 10)


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [0.5, 0.5], 1), (1, [0.5, 0.25], 1)], SCHEMA)
    assert topk.nearest_vectors(df, df.filter("vec_id = 0")).collect() == [(0, 1, 1, 512 * 512 + 512 * 256)]
    assert topk.nearest_vectors(df.limit(0), df.limit(0)).count() == 0


def test_repeated_ids(spark):
    df = spark.createDataFrame([(0, [0.5], 1), (0, [0.5], 1), (1, [0.25], 1), (1, [0.25], 1), (2, [0.5], 1)], SCHEMA)
    found = topk.nearest_vectors(df, df.filter("vec_id = 0"), k=3).select("rank", "vec_id").collect()
    assert sorted(map(tuple, found)) == [(1, 2), (2, 1), (3, 1)]


def test_reading_stops_early():
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 200, (40, 16))
    x = np.floor(centres[rng.integers(0, 40, 4000)] + rng.normal(0, 20, (4000, 16)))
    lists = topk.SortedLists(np.arange(4000), x)
    read = []
    for i in range(50):
        ids, scores, entries = lists.best(i, x[i], 10)
        exact = x @ x[i]
        exact[i] = -np.inf
        assert sorted(scores)[-10:] == sorted(exact)[-10:] and i not in ids
        read.append(entries / x.size)
    assert max(read) <= 1 and sum(read) / 50 < 0.9
