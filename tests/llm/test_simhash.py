import random
import re

import pytest
import xxhash

import sparkfolio.llm.simhash as simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits=4):
    """Smallest id reachable from each document, by comparing all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if label[i] < label[j] and (a ^ b).bit_count() <= bits:
                    label[j], changed = label[i], True
    return label


def texts():
    rng = random.Random(2)
    words = ["the", "And", "of", "Über", "x\xa0y", "É", "re", "sh", "ion"]
    base = ["".join(rng.choice(words) + rng.choice([" ", "\n", "  ", "\t"]) for _ in range(rng.randint(1, 80))) for _ in range(120)]
    near = [t + rng.choice(["", " end", " of the"]) for t in base[:60] for _ in range(2)]
    return [None, "", " \n", "one two", "ONE two", "a b c d", "word " * 2000] + base + near


@pytest.mark.parametrize("bucket", [16_384, 5])
def test_equals_all_pairs(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)  # a small limit cuts most buckets into parts
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, fingerprint int")
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    groups = plain_groups(prints)
    assert found == {i: (prints[i], groups[i]) for i in prints}


@pytest.mark.parametrize("n", [10, 1 << 25, 1 << 32])
def test_bands_cover_all_near_pairs(n):
    rng, masks = random.Random(4), simhash.band_masks(n, 4)
    for _ in range(300):
        change = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(change & m == 0 for m in masks)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
