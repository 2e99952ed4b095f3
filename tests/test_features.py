from pyspark.sql import functions as F

from sparkfolio.operators import features


def test_label_codes_and_dummies(spark):
    df = spark.createDataFrame([("Low",), ("Medium",), ("High",)], "m string")
    vocab = {r["level"]: r["code"] for r in features.level_vocabulary(df, ["m"]).collect()}
    assert vocab == {"High": 0, "Low": 1, "Medium": 2}
    cols = features.dummy_columns("m", list(vocab))
    assert [n for n, _ in cols] == ["m_Low", "m_Medium"]


def test_split_sizes_and_invariance(spark):
    assert features.split_sizes(6607) == (4624, 991, 992)
    df = spark.range(6607).withColumnRenamed("id", "k")
    a = features.three_way_split(df, "k")
    counts = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    assert counts == {"train": 4624, "test": 991, "valid": 992}
    b = features.three_way_split(df.repartition(7), "k")
    diff = a.select("k", "split").exceptAll(b.select("k", "split")).count()
    assert diff == 0


def test_split_follows_hash_order(spark):
    df = spark.range(50).withColumnRenamed("id", "k")
    rows = features.three_way_split(df, "k").select("k", "_h", "split").collect()
    order = [r["split"] for r in sorted(rows, key=lambda r: (r["_h"], r["k"]))]
    n_train, n_test, n_valid = features.split_sizes(50)
    assert order == ["train"] * n_train + ["test"] * n_test + ["valid"] * n_valid


def test_scaler_population_std(spark):
    train = spark.createDataFrame([(1.0,), (3.0,)], "x double")
    sc = features.scaler_dict(features.fit_scaler(train, ["x"]))
    out = features.apply_scaler(spark.createDataFrame([(5.0,)], "x double"), sc).first()["x"]
    assert out == 3.0


def test_polynomial_term_count(spark):
    from sparkfolio.operators.regression import n_terms
    assert [n_terms(24, d) for d in (2, 3, 4, 5)] == [324, 2924, 20474, 118754]
    df = spark.createDataFrame([(1, 2.0, 3.0)], "k long, a double, b double")
    got = {r["term"]: r["value"] for r in features.polynomial_long(df, "k", ["a", "b"], 2).collect()}
    assert got == {"a": 2.0, "b": 3.0, "a^2": 4.0, "a b": 6.0, "b^2": 9.0}


def test_polynomial_terms_come_from_a_table(spark):
    df = spark.createDataFrame([(1, 2, 3.0), (2, None, 5.0)], "k long, a long, b double")
    terms = features.polynomial_long(df, "k", ["a", "b"], 3)
    assert "explode" not in terms._jdf.queryExecution().toString()
    got = {(r.k, r.term): r.value for r in terms.collect()}
    assert len(got) == 18 and got[1, "a^2 b"] == 12.0 and got[1, "b^3"] == 27.0
    assert got[2, "b^2"] == 25.0 and got[2, "a b"] is None and got[2, "a"] is None
