"""One-hot maps against a plain Python encoding, on rows the test builds."""

from __future__ import annotations

from tabwise.operators import encode


def test_one_hot_matches_python(spark):
    # Made-up rows: a text and an integer-coded column, with NULLs and case variants.
    rows = [(1, "Sales", 2), (2, "HR", 10), (3, None, 2), (4, "SALES", None), (5, "HR", 3)]
    df = spark.createDataFrame(rows, "id int, dept string, grade int")
    out = {r["id"]: r["indicators"] for r in encode.one_hot(df, ["dept", "grade"], keep=["id"]).collect()}
    dept_levels = sorted({r[1] for r in rows if r[1] is not None}, key=lambda s: [ord(c) for c in s])
    grade_levels = sorted({r[2] for r in rows if r[2] is not None})
    for i, dept, grade in rows:
        expected = {f"dept_{lvl}": int(dept == lvl) for lvl in dept_levels[1:]}
        expected |= {f"grade_{lvl}": int(grade == lvl) for lvl in grade_levels[1:]}
        assert out[i] == expected


def test_single_level_column_gives_no_indicator(spark):
    df = spark.createDataFrame([(1, "Y"), (2, "Y"), (3, None)], "id int, over18 string")
    assert all(r["indicators"] == {} for r in encode.one_hot(df, ["over18"], keep=["id"]).collect())
