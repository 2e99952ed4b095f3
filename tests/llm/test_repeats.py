import random
from collections import Counter

import numpy as np
import pytest

import sparkfolio.llm.repeats as repeats


def plain_removal(texts, least):
    """Mark the bytes of every window that occurs twice, window by window."""
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + least] for d in data for i in range(len(d) - least + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), dtype=bool)
        for i in range(len(d) - least + 1):
            if count[d[i : i + least]] > 1:
                gone[i : i + least] = True
        out.append((int(gone.sum()), len(list(repeats.runs(gone))), bytes(np.frombuffer(d, dtype="uint8")[~gone])))
    return out


def odd_texts():
    rng = random.Random(6)
    words = ["the", "of", "Über", "shé", "\n", "ion", "a", "zz", "\x00", "\U0001f600"]
    some = lambda n: " ".join(rng.choice(words) + str(rng.randint(0, 99)) for _ in range(n))
    shared = [some(60), some(25), "x" * 300, "ab" * 200, some(300)]
    texts = [None, "", "short", "a" * 199, "a" * 200, "a" * 201, "a" * 900, "b" * 450 + "a" * 450, "for " * 400, "zyx" * 200]
    for _ in range(150):
        text = some(rng.randint(1, 80))
        for _ in range(rng.randint(0, 3)):
            piece = rng.choice(shared)
            a = rng.randint(0, len(piece) // 2)
            text += piece[a : a + rng.randint(100, 700)] + some(rng.randint(0, 20))
        texts.append(text)
    near = texts[100]
    return texts + texts[20:30] + [near.replace("ion", "iom", 1), near.replace("the", "thee", 2), near[50:]]


@pytest.mark.parametrize("slice_bytes, broadcast, crowded", [(1 << 20, 4_000_000, 4096), (700, 4_000_000, 4096), (1 << 20, 0, 4096), (1 << 20, 4_000_000, 5), (700, 0, 2)])
def test_equals_window_by_window(spark, monkeypatch, slice_bytes, broadcast, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "SLICE", slice_bytes)
    monkeypatch.setattr(repeats, "BROADCAST", broadcast)
    monkeypatch.setattr(repeats, "SORTED", 5000)
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, removed string").repartition(3)
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, (removed, spans, kept) in enumerate(plain_removal(texts, 200)):
        assert (found[i].n_removed, len(found[i].removed), bytes(found[i].kept)) == (removed, spans, kept), i
        assert found[i].n_bytes == len((texts[i] or "").encode())


def test_suffix_order_is_exact():
    rng = np.random.default_rng(3)
    for letters in (2, 4, 200):
        data = np.append(rng.integers(1, letters + 1, 2000).astype("uint8"), np.uint8(0))
        order = repeats.suffix_order(data, np.ones(len(data), dtype=bool), 50)
        keys = [data[i : i + 50].tobytes() for i in order.tolist()]
        assert keys == sorted(keys) and sorted(order.tolist()) == list(range(len(data)))


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passage_in_many_surroundings_is_spread(spark, monkeypatch):
    rng = random.Random(4)
    some = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    passage = some(400)
    docs = spark.createDataFrame([(i, some(300) + passage + some(300)) for i in range(5000)], "doc_id long, text string")
    most, spans = [], repeats.repeated_spans

    def watched(segments, least):
        distinct = segments.filter("segment is not null").groupBy("anchor").agg({"segment": "count"})
        most.append(distinct.agg({"count(segment)": "max"}).first()[0])
        return spans(segments, least)

    monkeypatch.setattr(repeats, "repeated_spans", watched)
    monkeypatch.setattr(repeats, "CROWDED", 500)
    assert repeats.remove_repeats(docs).filter("n_removed between 400 and 430").count() == 5000
    assert most[0] < 500


def test_copies_are_dealt_out(spark):
    from pyspark.sql import functions as F
    texts = ["same " * 50] * 2000 + [None, ""] * 500 + [f"text {i} " * 30 for i in range(1000)]
    rows = spark.createDataFrame([(i, t or "") for i, t in enumerate(texts)], "doc_id long, text string").withColumn("digest", F.unhex(F.md5("text")))
    spans = rows.filter("doc_id in (0, 3000)").select("digest", F.lit(1).cast("long").alias("start"), F.lit(9).cast("long").alias("end"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    for k, v in zip(before, ("-1", "false", "16")):
        spark.conf.set(k, v)
    found = repeats.with_spans(rows, spans, 200).withColumn("task", F.spark_partition_id())
    tasks = found.groupBy("task").count().collect()
    assert sorted(r.doc_id for r in found.filter("spans is not null").collect()) == [*range(2000), 3000]
    assert found.count() == len(texts)
    for k, v in before.items():
        spark.conf.set(k, v)
    assert max(r["count"] for r in tasks) < 3 * len(texts) / 16
