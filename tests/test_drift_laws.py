"""Drift laws on small tables the test builds, including odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tabwise.operators.impute import prepare_monitoring
from tabwise.plans.drift import batch_drift, score_prepared


def _table(spark, rows):
    return spark.createDataFrame(rows, "x double, c string, k int")


ROWS = [(float(i % 17), "a" if i % 3 else "b", i % 2) for i in range(300)] + \
       [(float("nan"), None, None), (None, "a", 1), (5.0, "A", 0), (5.0, " a", 0)]


def test_sample_against_itself_has_no_drift(spark):
    df = _table(spark, ROWS)
    t = {r["column_name"]: r for r in batch_drift(df, df, ["x", "c", "k"], statistics={"cdf", "chi2", "z", "bins"}).collect()}
    assert t["x"]["ks"] == 0.0 and t["x"]["ks_p"] == 1.0 and t["x"]["wasserstein"] == 0.0
    assert t["c"]["chi2"] == 0.0 and abs(t["c"]["psi"]) < 1e-12 and abs(t["c"]["js"]) < 1e-6
    assert not any(r["drifted"] for r in t.values())


def test_ks_and_psi_are_symmetric(spark):
    a = _table(spark, ROWS)
    b = _table(spark, [(float(i % 11) + 2, "b", 1) for i in range(200)])
    ab = {r["column_name"]: r for r in batch_drift(a, b, ["x", "c"], statistics={"cdf", "chi2", "z", "bins"}).collect()}
    ba = {r["column_name"]: r for r in batch_drift(b, a, ["x", "c"], statistics={"cdf", "chi2", "z", "bins"}).collect()}
    assert abs(ab["x"]["ks"] - ba["x"]["ks"]) < 1e-12
    assert abs(ab["c"]["psi"] - ba["c"]["psi"]) < 1e-9


def test_constant_shift_gives_scaled_wasserstein(spark):
    import numpy as np
    base = [(float(v),) for v in range(50)]
    a = spark.createDataFrame(base, "x double")
    b = spark.createDataFrame([(v + 3.0,) for (v,) in base], "x double")
    t = batch_drift(a, b, ["x"], statistics={"cdf", "chi2", "z", "bins"}).first()
    sd = float(np.std([v for (v,) in base]))
    assert abs(t["wasserstein"] - 3.0 / sd) < 1e-9


def test_empty_side_gives_null_scores(spark):
    a = _table(spark, ROWS)
    b = _table(spark, [(None, None, None)])
    t = {r["column_name"]: r for r in batch_drift(a, b, ["x", "c"], statistics={"cdf", "chi2", "z", "bins"}).collect()}
    assert t["x"]["n_current"] == 0 and t["x"]["ks"] is None and t["x"]["score"] is None
    assert t["x"]["drifted"] is False or t["x"]["drifted"] is None


def test_report_share_and_kind(spark):
    a = _table(spark, ROWS)
    report, _ = score_prepared(a, a, ["x", "c", "k"], 0.05, 0.15)
    rows = {r["column_name"]: r for r in report.collect()}
    assert rows["x"]["kind"] == "numeric" and rows["k"]["kind"] == "categorical"
    assert all(r["drift_share"] == 0.0 and r["passed"] for r in rows.values())


def test_a_numeric_column_that_vanishes_drifts(spark):
    rows = spark.range(3000).select((F.col("id") % 50).cast("double").alias("x"), (F.col("id") % 7).cast("int").alias("y"), F.lit("a").alias("z"))
    gone = rows.withColumn("x", F.lit(None).cast("double"))
    prepared = [prepare_monitoring(df, ["x", "y", "z"], retype=True) for df in (rows, gone)]
    report = {r["column_name"]: r for r in score_prepared(*prepared, ["x", "y", "z"], 0.05, 0.15)[0].collect()}
    assert {c: r["drifted"] for c, r in report.items()} == {"x": True, "y": False, "z": False}
    assert report["x"]["kind"] == "categorical" and not report["x"]["passed"]
    both = score_prepared(prepared[1], prepared[1], ["x", "y", "z"], 0.05, 0.15)[0]
    assert both.where("drifted").isEmpty()
