import random

from sparkfolio.llm.quality import select_quality


def corpus(spark):
    """Made-up texts: plain sentences, and junk with a sign after each word."""
    rng = random.Random(3)
    words = ["tree", "river", "stone", "walks", "over", "the", "a", "green", "hill", "and", "sings"]
    rows = []
    for i in range(1200):
        text = rng.choices(words, k=rng.randint(8, 60))
        rows.append((i, " ".join(w + "%%%" for w in text) if i % 4 == 0 else " ".join(text) + "."))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_held_out_accuracy(spark):
    docs = corpus(spark)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(600)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in select_quality(docs, labels).select("doc_id").collect()}
    unseen = range(600, 1200)
    assert sum(i in kept for i in unseen if i % 4) / 450 >= 0.98
    assert sum(i in kept for i in unseen if i % 4 == 0) / 150 <= 0.02
    again = {r.doc_id for r in select_quality(docs.repartition(5), labels).select("doc_id").collect()}
    assert kept == again


def test_few_toxic_words_in_long_texts(spark):
    # Made-up insults in otherwise plain sentences.
    rng = random.Random(5)
    plain = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(300)]
    rows = []
    for i in range(2000):
        text = rng.choices(plain, k=rng.randint(100, 800))
        if i % 5 == 0:
            text[10:13] = rng.choices(["grobnik", "flunzer"], k=3)
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(1000)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in select_quality(docs, labels).select("doc_id").collect()}
    unseen = range(1000, 2000)
    assert sum(i in kept for i in unseen if i % 5) / 800 >= 0.98
    assert sum(i in kept for i in unseen if i % 5 == 0) / 200 <= 0.1


def test_rare_toxic_words(spark):
    # Made-up insults, each in few of the otherwise plain texts.
    rng = random.Random(8)
    plain = ["".join(rng.choices("aeioulmnrst", k=5)) for _ in range(300)]
    insults = ["".join(rng.choices("bdfgkpvz", k=5)) for _ in range(16)]
    rows = []
    for i in range(4000):
        text = rng.choices(plain, k=rng.randint(30, 200))
        if i % 20 == 0:
            text[10:13] = rng.choices(insults, k=3)
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 20 == 0)) for i in range(2000)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in select_quality(docs, labels).select("doc_id").collect()}
    unseen = range(2000, 4000)
    assert sum(i in kept for i in unseen if i % 20) / 1900 >= 0.98
    assert sum(i in kept for i in unseen if i % 20 == 0) / 100 <= 0.1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1.0), (1, "", 1.0), (2, "word " * 100_000, 1.0), (2, "word", 1.0)], "doc_id long, text string, log_weight double")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert select_quality(docs.filter("doc_id is not null"), none).count() == 3
    some = spark.createDataFrame([(None, 1, 0), (2, 1, None), (2, 1, 0), (1, None, 1)], none.schema)
    assert select_quality(docs, some).count() >= 1
    assert select_quality(docs.limit(0), some).count() == 0


def test_rows_without_id_are_drawn_one_by_one(spark):
    rng, words = random.Random(2), "one two three four five six seven eight".split()  # in ever new order
    docs = spark.createDataFrame([(i if i < 300 else None, " ".join(rng.sample(words, 8))) for i in range(900)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(300)], "doc_id long, quality int, toxic int")
    kept = select_quality(docs, labels, good_kept=0.5).filter("doc_id is null")
    assert 200 < kept.count() < 400
