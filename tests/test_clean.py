from sparkfolio.operators import clean


def test_fences_cap_and_truncate(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 5, 100])] + [(9, None)],
                               "id long, x double")
    f = clean.iqr_fences(df, ["x"]).first()
    assert (f["q1"], f["q3"], f["lower"], f["upper"]) == (2.25, 4.75, -1.5, 8.5)
    capped = clean.cap(df, clean.fence_dict(clean.iqr_fences(df, ["x"])))
    got = {r["id"]: r["x"] for r in capped.collect()}
    assert got[5] == 8.5 and got[9] is None and len(got) == 7
    assert capped.selectExpr("cast(x as bigint) as t").where("t = 8").count() == 1


def test_mode_tie_takes_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    r = clean.mode_values(df, ["c"]).first()
    assert r["mode"] == "a" and r["filled"] == 1


def test_outlier_report_after_is_zero(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 100, -50]], "x double")
    fences = clean.fence_dict(clean.iqr_fences(df, ["x"]))
    r = clean.outlier_report(df, fences).first()
    assert r["before"] == 2 and r["after"] == 0 and r["before_pct"] == round(200 / 7, 2)
