"""Sketch-based operators stay within their stated error bounds at sf0.01."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tabwise.plans import drift, sketches
from tabwise.sources.tables import hr_table, load_spec


def _sorted_values(spark, d, c):
    df = hr_table(spark, d)
    x = F.when(~F.isnan(c), F.col(c))
    return sorted(r[0] for r in df.select(x.alias("v")).where("v IS NOT NULL").collect())


def test_quantiles_within_rank_error(spark, sf001):
    got = sketches.approx_quantiles(spark, sf001).collect()
    for c in ("age", "monthly_income", "daily_rate"):
        vals = _sorted_values(spark, sf001, c)
        n = len(vals)
        rows = sorted((r["q"], r["value"]) for r in got if r["column_name"] == c)
        assert [v for _, v in rows] == sorted(v for _, v in rows)
        for q, v in rows:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.001 * n + 1


def test_distinct_estimates(spark, sf001):
    got = {r["column_name"]: r for r in sketches.approx_distinct_levels(spark, sf001).collect()}
    df = hr_table(spark, sf001)
    for c in ("record_id", "batch_id", "age", "job_role", "monthly_income"):
        x = F.when(~F.isnan(c), F.col(c)) if dict(df.dtypes)[c] == "double" else F.col(c)
        exact = df.select(x.alias("v")).where("v IS NOT NULL").distinct().count()
        est = got[c]["distinct_estimate"]
        if exact <= 100:
            assert est == exact
        else:
            assert abs(est - exact) <= 0.05 * exact


def test_ks_estimate_within_bound(spark, sf001):
    exact = {r["column_name"]: r["statistic"] for r in drift.drift_ks(spark, sf001).collect()}
    approx = {r["column_name"]: r["statistic"] for r in sketches.approx_drift_ks(spark, sf001).collect()}
    assert set(exact) == set(approx) == set(load_spec(spark, sf001).numeric)
    for c, d in exact.items():
        assert abs(approx[c] - d) <= 0.01, c


def test_simulated_monitor_flags_shifted_features(spark, sf001):
    rows = {r["column_name"]: r for r in drift.monitor_drift_simulated(spark, sf001, strict=False).collect()}
    assert len(rows) == 33
    assert rows["monthly_income"]["drifted"] and rows["distance_from_home"]["drifted"]
