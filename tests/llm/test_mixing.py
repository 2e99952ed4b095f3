import numpy as np
import pytest

import sparkfolio.llm.mixing as mixing

SCHEMA = "doc_id long, text string, source string, size int"


def plain_targets(sizes):
    """Share by weight, cap at three times the size, share the excess anew."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), set()
    while True:
        free = [s for s in order if s not in capped]
        rest = total - sum(3 * sizes[s] for s in capped)
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return share | {s: 3 * sizes[s] for s in capped}
        capped |= over


def documents(spark):
    rng = np.random.default_rng(8)
    rows = []
    for source, n in (("a", 900), ("b", 30), ("Z", 60), ("é", 200), (None, 25), ("none", 3)):
        rows += [(len(rows) + i, None if source == "none" else "w " * int(rng.pareto(1.5) * 20 + 1), source, 1) for i in range(n)]
    return spark.createDataFrame(rows + [(len(rows), "", "a", 1)], SCHEMA)


@pytest.mark.parametrize("block", [4096, 50])
def test_sources_come_near_their_targets(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK", block)
    docs = documents(spark)
    mixed = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert len(mixed) == docs.count()
    sizes = {None if s != s else s: int(g["size"].sum()) for s, g in mixed.groupby("source", dropna=False)}
    expected = plain_targets(sizes)
    for source, group in mixed.groupby("source", dropna=False):
        source = None if source != source else source
        assert group["target"].unique() == pytest.approx([expected[source]])
        assert (group["source_size"] == sizes[source]).all()
        assert abs(group["taken"].sum() - expected[source]) <= group["size"].max()
    assert (mixed["taken"] <= 3 * mixed["size"]).all()
    again = mixing.mix_sources(docs.repartition(3)).toPandas()
    assert dict(zip(mixed["doc_id"], mixed["taken"])) == dict(zip(again["doc_id"], again["taken"]))


def test_flight_keeps_both_sums():
    rng = np.random.default_rng(1)
    sizes, p = rng.integers(1, 500, 400), rng.random(400)
    done = mixing.settle(p, sizes, False, rng)
    assert ((done > 0) & (done < 1)).sum() <= 2
    assert done.sum() == pytest.approx(p.sum(), abs=1e-5) and (done * sizes).sum() == pytest.approx((p * sizes).sum(), abs=1e-3)


def test_probabilities_are_kept_on_average():
    sizes, p = np.array([5, 80, 3, 40, 7, 9, 30, 2]), np.full(8, 0.3)
    drawn = np.mean([mixing.settle(p, sizes, False, np.random.default_rng(i)) for i in range(3000)], axis=0)
    assert drawn == pytest.approx(p, abs=0.04)


def test_no_words_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None, None, 1), (1, "", "x", 1)], SCHEMA)
    assert {tuple(r) for r in mixing.mix_sources(docs).collect()} == {(1, 0, 0, 0.0, 0, 0)}
    assert mixing.mix_sources(docs.limit(0)).count() == 0
