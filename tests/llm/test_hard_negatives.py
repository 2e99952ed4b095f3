import math
import random

import pytest

from sparkfolio.llm import hard_negatives
from sparkfolio.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows, anchors):
    fine = {(i, tuple(math.floor(256 * x) for x in v), n) for i, v, n in rows
            if i is not None and n is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, av, label in fine:
        if a not in anchors:
            continue
        others = sorted({(-sum(x * y for x, y in zip(av, v)), i, n) for i, v, n in fine if i != a and len(v) == len(av)})
        for p, positive, _ in [o for o in others if o[2] == label][:5]:
            fit = [(s, i) for s, i, n in others if n != label and 80 * -p <= 100 * -s <= 100 * -p][:5]
            out += [(a, positive, r, i, -p, -s) for r, (s, i) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("anchors, scores", [(16_384, 1 << 21), (6, 50)])
def test_equals_brute_force(spark, monkeypatch, anchors, scores):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "SCORES", scores)
    rng = random.Random(1)
    coarse = lambda: rng.choice([-0.5, -0.25, 0.0, 0.125, 0.5])  # few values, hence many ties
    rows = [(i, [coarse() for _ in range(4)], rng.randrange(3)) for i in range(300)]
    rows += [(i, [0.5, 0.25, 0.25, 0.5], i % 2) for i in range(300, 420)]  # one vector many times
    rows += rows[10:20]  # repeated rows
    rows += [(430, None, 0), (440, [None] * 4, 0), (450, [float("nan")] * 4, 0), (460, [1.0] * 4, None), (470, [1.0, 2.0], 0),
             (471, [1.0, 2.5], 0), (472, [0.9, 2.0], 1), (None, [0.5] * 4, 0), (480, [], 1)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = sorted(map(tuple, mine_hard_negatives(df, df.filter("vec_id % 10 = 0")).collect()))
    assert found == brute_force(rows, set(range(0, 1000, 10)))
    assert len(found) > 500


def test_few_and_no_rows(spark):
    # The negatives score 80.08 and 79.69 percent of what the positive does.
    df = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.80078125, 0.0], 2), (3, [0.796875, 0.0], 2)], SCHEMA)
    assert mine_hard_negatives(df, df.filter("vec_id = 0")).collect() == [(0, 1, 1, 2, 65536, 205 * 256)]
    assert mine_hard_negatives(df, df.limit(0)).count() == 0
    assert mine_hard_negatives(df.limit(0), df.limit(0)).count() == 0
