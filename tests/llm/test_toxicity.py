import random

import numpy as np
import pytest

from sparkfolio.llm import toxicity
from sparkfolio.llm.toxicity import BUCKETS, SIZES, present, score_toxicity

DOCS = "doc_id long, text string"
LABELS = "doc_id long, toxic int"


def test_held_out_accuracy(spark):
    # Made-up insults, with changing ends and case, in otherwise plain texts.
    rng = random.Random(2)
    plain = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(400)]
    rows = []
    for i in range(1500):
        words = rng.choices(plain, k=rng.randint(20, 600))
        if i % 5 == 0:
            words[rng.randrange(len(words))] = rng.choice(["grobnik", "Grobniks", "FLUNZER", "flunzers!"])
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1000)], LABELS)
    found = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert len(found) == 1500
    unseen = range(1000, 1500)
    assert sum(found[i].predicted for i in unseen if i % 5 == 0) >= 95
    assert sum(found[i].predicted for i in unseen if i % 5) <= 2
    assert all(found[i].predicted == (found[i].score >= 0.5) and 0 <= found[i].score <= 1 for i in found)


def test_ngrams_of_long_texts(monkeypatch):
    every = np.ones(BUCKETS, bool)
    text = "".join(random.Random(4).choices("abc dé\n", k=3000))
    padded = f" {text} "
    ngrams = {padded[i : i + n] for n in SIZES for i in range(len(padded) - n + 1)}
    whole = present(text, every).tolist()
    assert len(whole) <= len({g.replace("\n", " ") for g in ngrams})
    assert len(whole) >= 0.98 * len({g.replace("\n", " ") for g in ngrams})  # few share a bucket
    monkeypatch.setattr(toxicity, "PIECE", 100)
    assert present(text, every).tolist() == whole


@pytest.mark.parametrize("labelled", [[], [(1, 0), (2, 0)], [(1, 1)], [(None, 1), (1, None)], [(1, 1), (1, 0), (2, 0), (99, 1)]])
def test_odd_rows(spark, labelled):
    docs = spark.createDataFrame([(None, None, "x"), (1, "", "x"), (2, "a\x00b" * 50_000, "x"), (2, "a", "x"), (2, "a", "x")], DOCS + ", score string")
    found = score_toxicity(docs, spark.createDataFrame(labelled, LABELS)).collect()
    assert len(found) == 5
    assert all(0 <= r.score <= 1 and r.predicted in (0, 1) for r in found)
    assert len({r.score for r in found if r.text == "a"}) == 1
    assert score_toxicity(docs.limit(0), spark.createDataFrame(labelled, LABELS)).count() == 0
