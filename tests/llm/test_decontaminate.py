import random

import pytest

import sparkfolio.llm.decontaminate as decontaminate


def least_edits(passage, text):
    """Fewest edits between the passage and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def changed(rng, text, edits):
    letters = list(text)
    for _ in range(edits):
        i = rng.randrange(len(letters))
        kind = rng.randrange(3)
        letters[i : i + (kind != 0)] = [] if kind == 1 else [rng.choice("abc xyz")]
    return "".join(letters)


@pytest.mark.parametrize("block", [4_000_000, 150])
def test_equals_full_alignment(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block)
    rng = random.Random(7)
    some = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))
    items = [(i, some(rng.randint(12, 40))) for i in range(12)]
    texts = [(0, None), (1, ""), (2, items[0][1]), (3, items[1][1].upper().replace(" ", "\n")), (4, items[2][1][: len(items[2][1]) // 2])]
    for i in range(5, 80):
        passage = rng.choice(items)[1]
        texts.append((i, some(20) + changed(rng, passage, rng.randint(0, 8)) + some(rng.randint(0, 20))))
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, edits int")
    benchmark = spark.createDataFrame(items + [(90, None), (91, "short"), (items[0][0], items[0][1])], "item_id long, text string")
    rows = decontaminate.benchmark_matches(docs, benchmark).collect()
    found = {(r.doc_id, r.item_id): r.edits for r in rows}
    plain = lambda t: " ".join(("\0" if t is None else t).lower().split("\n"))
    for d, text in texts:
        for i, item in items:
            edits = least_edits(plain(item), plain(text))
            if edits <= decontaminate.edits_allowed(len(item), decontaminate.EDIT_RATE):
                assert found.pop((d, i)) == edits, (d, i)
    assert not found


def test_spans_and_empty_tables(spark):
    passage = "the quick brown fox jumps over the lazy dog again"
    docs = spark.createDataFrame([(1, "é " + passage + " end " + passage)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("q", passage)], "item_id string, text string")
    found = sorted((r.start, r.end, r.edits) for r in decontaminate.benchmark_matches(docs, benchmark).collect())
    n = len(passage)
    assert found == [(2, 2 + n, 0), (7 + n, 7 + 2 * n, 0)]
    assert decontaminate.benchmark_matches(docs.limit(0), benchmark).count() == 0
    assert decontaminate.benchmark_matches(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("passage", ["-" * 80, "Fill in: " + "-" * 80 + " and sign the form at the bottom", " " * 200 + "end of the page"])
def test_dull_texts_take_no_longer(passage):
    import time

    passages = decontaminate.Passages([1], [passage], 0.05)
    dull = ("-" if "-" in passage else " ") * 1_000_000
    start = time.perf_counter()
    matches = passages.matches(decontaminate.letters(dull + passage + dull))
    assert time.perf_counter() - start < 20
    if passage == "-" * 80:
        assert len(matches) == 2_000_080 // 80 and all(m[3] == 0 for m in matches)
    else:
        assert (1, 1_000_000, 1_000_000 + len(passage), 0) in matches


def test_dull_passages_equal_full_alignment():
    rng = random.Random(9)
    for _ in range(150):
        passage = "".join(rng.choice(["-" * rng.randint(5, 30), "ab" * rng.randint(3, 9), "x. y"]) for _ in range(4))
        text = "-" * rng.randint(0, 50) + changed(rng, passage, rng.randint(0, 5)) + "-" * rng.randint(0, 50)
        found = decontaminate.Passages([1], [passage], 0.05).matches(decontaminate.letters(text))
        edits = decontaminate.edits_allowed(len(passage), 0.05)
        least = least_edits(passage, text)
        assert bool(found) == (least <= edits and len(passage) >= decontaminate.Q)
        if found:
            assert min(m[3] for m in found) == least
