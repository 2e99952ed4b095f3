import os

from sparkfolio.operators.profile import select_numeric
from sparkfolio.plans import exam
from sparkfolio.plans.exam import ingest
from sparkfolio.sources.tables import EXAM_SCHEMA, read_csv

GOOD = {"record_id": 1, "student_code": "s", "Hours_Studied": 1, "Attendance": 90, "Parental_Involvement": "low ", "Access_to_Resources": "High",
        "Extracurricular_Activities": "Yes", "Sleep_Hours": 7, "Previous_Scores": 50, "Motivation_Level": "Medium", "Internet_Access": "No",
        "Tutoring_Sessions": 0, "Family_Income": "Low", "Teacher_Quality": None, "School_Type": "Public", "Peer_Influence": "Neutral",
        "Physical_Activity": 2, "Learning_Disabilities": "No", "Parental_Education_Level": "college", "Distance_from_Home": None, "Gender": "Male", "Exam_Score": 70}


def table(spark, *changes):
    return spark.createDataFrame([tuple((GOOD | {"record_id": i} | c).values()) for i, c in enumerate(changes)], EXAM_SCHEMA)


def test_first_failed_check(spark):
    rows = table(spark, {}, {"Sleep_Hours": -1, "Gender": None}, {"Attendance": 101, "Exam_Score": None}, {"Attendance": 101},
                 {"Teacher_Quality": ""}, {"Gender": None}, {"Family_Income": "N/A"})
    good, bad = ingest(rows)
    assert [(r.record_id, r.Parental_Involvement, r.Parental_Education_Level) for r in good.collect()] == [(0, "Low", "College")]
    assert {r.record_id: (r.failed_column, r.reason, r.value) for r in bad.collect()} == {
        1: ("Sleep_Hours", "negative", "-1"), 2: ("Exam_Score", "missing", None), 3: ("Attendance", "above_100", "101"),
        4: ("Teacher_Quality", "unknown_level", ""), 5: ("Gender", "missing", None), 6: ("Family_Income", "unknown_level", "N/A")}


def test_csv_round_trip(spark, scratch):
    odd = ['a,b', '"', 'x "y" z', " both ends ", "back\\slash\\", 'q\\"', "two\nlines", "Nữ", "N/A", "?", "", None, "#c", "'"]
    rows = table(spark, *({"student_code": t} for t in odd))
    with open(scratch + "/a.csv", "w", encoding="utf-8", newline="") as f:
        quoted = lambda v: "" if v is None else '"' + str(v).replace('"', '""') + '"'
        f.write(",".join(rows.columns) + "\n" + "".join(",".join(map(quoted, r)) + "\n" for r in rows.collect()))
    found = {r.record_id: r for r in read_csv(spark, scratch + "/a.csv", EXAM_SCHEMA).collect()}
    assert [found[i].student_code for i in range(len(odd))] == [t or None for t in odd]
    assert found[0].Attendance == 90 and len(found) == len(odd)


def test_numeric_columns_by_type(spark):
    df = spark.createDataFrame([("1", 2, 3.0, True, None)], "a string, b long, c double, d boolean, e decimal(5,2)")
    assert select_numeric(df).columns == ["b", "c", "e"]


def test_encoding_does_not_depend_on_the_levels_present(spark, data_root):
    raw = exam.load(spark, os.path.join(data_root, "sf0.001"))
    whole = exam.encode(rows := exam.canonical_rows(raw), exam.fit_preparation(rows))
    codes = {r.record_id: r.Parental_Education_Level for r in whole.collect()}
    few = rows.filter("Parental_Education_Level <> 'College' and Distance_from_Home <> 'Far'")
    encoded = exam.encode(few, exam.fit_preparation(few))
    assert encoded.columns == whole.columns and len(whole.columns) == 26
    found = {r.record_id: r.Parental_Education_Level for r in encoded.collect()}
    assert found and set(found.values()) == {1, 2} and all(codes[k] == v for k, v in found.items())
    none = exam.encode(rows.limit(0), exam.fit_preparation(rows.limit(0)))
    assert none.columns == whole.columns and none.count() == 0


def test_stages_share_the_canonical_rows(spark):
    from sparkfolio.plans import exam
    from sparkfolio.sources.tables import EXAM_SCHEMA
    context = exam.ExamContext(spark, spark.createDataFrame([], EXAM_SCHEMA))
    assert "Exchange" not in context.encoded._jdf.queryExecution().toString()
