import random
import re
from collections import Counter

import pytest

from sparkfolio.llm import spelling
from sparkfolio.llm.spelling import spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts):
    runs = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in runs.items() if len(w) >= 5 and c >= 3}
    links = {w: [v for v in n if near(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in links.items() if v}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n[w], len(links[w]), n.get(form.get(w))) for w in n)


@pytest.mark.parametrize("box, leaf", [(1 << 15, 128), (20, 3)])
def test_equals_brute_force(spark, monkeypatch, box, leaf):
    monkeypatch.setattr(spelling, "BOX", box)
    monkeypatch.setattr(spelling, "LEAF", leaf)
    rng = random.Random(1)
    words = ["".join(rng.choices("abeé", k=rng.randint(4, 7))) for _ in range(150)]
    words += ["".join(rng.sample("abcdefg", 7)) for _ in range(60)]  # equal counts in other orders
    words += ["x" * 40 + rng.choice("xyzÀ") + "x" * rng.randint(0, 2) for _ in range(10)]
    texts = [" ".join(rng.choices(words, weights=[1 / (i % 50 + 1) for i in range(len(words))], k=60)) for _ in range(80)]
    texts += [t.upper().replace(" ", "-1-") for t in texts[:20]] + [None, "", "  ", "long" * 100_000, "Ö÷×ß! " * 3]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    found = sorted(map(tuple, spelling_variants(docs).collect()), key=lambda r: r[0])
    assert found == brute_force(texts)
    assert sum(r[1] is not None for r in found) > 20


def test_forms_are_followed_to_the_last(spark):
    texts = ["planet " * 64 + "planes " * 32 + "planer " * 16 + "plader " * 8 + "pladers " * 4]
    found = {r.word: (r.form, r.root) for r in spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert found["pladers"] == ("plader", "planet")
    assert found["planet"] == (None, "planet")


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("a b c",)], "text string")
    assert spelling_variants(docs).count() == 0
    assert spelling_variants(docs.limit(0)).count() == 0
