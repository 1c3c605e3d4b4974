"""Running totals and exact quantiles: the bucketed path equals the single-window path."""

from __future__ import annotations

import random

import numpy as np

from tabwise.functions.ordered import first_k_by_draw, quantiles_from_counts, running_totals


def _rows(n=3000, seed=3):
    rng = random.Random(seed)
    # Group "a" holds most rows, as a hot key would.
    return [("a" if rng.random() < 0.8 else "b", float(rng.randint(0, 400)), rng.randint(0, 3))
            for _ in range(n)]


def test_bucketed_running_totals_equal_single_window(spark):
    df = spark.createDataFrame(_rows(), "g string, x double, w int") \
              .groupBy("g", "x").sum("w").withColumnRenamed("sum(w)", "w")
    plain = running_totals(df, ["g"], ["x"], ["w"], with_next=True, with_group_totals=True)
    bucketed = running_totals(df, ["g"], ["x"], ["w"], with_next=True, with_group_totals=True,
                              n_buckets=7)
    cols = ["g", "x", "w", "cum_w", "next_x", "total_w"]
    assert sorted(plain.select(cols).collect()) == sorted(bucketed.select(cols).collect())


def test_exact_quantiles_match_numpy(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, x double, w int").groupBy("g", "x").count()
    for buckets in (1, 7):
        q = {r["g"]: r for r in quantiles_from_counts(df, ["g"], "x", "count", [0.25, 0.5, 0.75],
                                                      n_buckets=buckets).collect()}
        for g in ("a", "b"):
            xs = np.array([x for gg, x, _ in rows if gg == g])
            expected = np.quantile(xs, [0.25, 0.5, 0.75])
            got = [q[g]["q0"], q[g]["q1"], q[g]["q2"]]
            assert np.allclose(got, expected), (g, got, expected)


def test_median_of_even_count_interpolates(spark):
    df = spark.createDataFrame([(20.0, 1), (30.0, 1), (40.0, 1), (50.0, 1)], "x double, c long")
    r = quantiles_from_counts(df, [], "x", "c", [0.5]).first()
    assert r["q0"] == 35.0 and r["n"] == 4


def test_first_k_by_draw_picks_exactly_k(spark):
    from pyspark.sql import functions as F
    df = spark.range(5000).withColumn("g", (F.col("id") % 3 == 0).cast("int")) \
              .withColumn("u", F.rand(5))
    quota = spark.createDataFrame([(0, 1234), (1, 7)], "g int, k bigint")
    out = first_k_by_draw(df, ["g"], "u", quota, n_buckets=16)
    got = {r["g"]: r["n"] for r in out.where("chosen").groupBy("g").agg(F.count("*").alias("n")).collect()}
    assert got == {0: 1234, 1: 7}
    assert out.count() == 5000


def test_first_k_by_draw_counts_copies_one_by_one(spark):
    rows = [("a", 0.25)] * 5 + [("a", 0.1), ("a", 0.9), ("b", 0.5)]
    df = spark.createDataFrame(rows, "g string, u double")
    for k, expected in ((0, []), (1, [0.1]), (3, [0.1, 0.25, 0.25]), (6, [0.1] + [0.25] * 5), (9, [0.1] + [0.25] * 5 + [0.9])):
        quota = spark.createDataFrame([("a", k), ("b", 1)], "g string, k bigint")
        out = first_k_by_draw(df, ["g"], "u", quota, n_buckets=4).collect()
        assert sorted(r["u"] for r in out if r["chosen"] and r["g"] == "a") == expected
        assert len(out) == len(rows) and [r["g"] for r in out if r["chosen"] and r["g"] != "a"] == ["b"]
        whole = first_k_by_draw(df.where("g = 'a'"), [], "u", quota.where("g = 'a'").select("k")).collect()
        assert sorted(r["u"] for r in whole if r["chosen"]) == expected


def test_first_k_by_draw_counts_rows_before_its_plan(spark):
    df = spark.range(1000).selectExpr("id % 2 AS g", "id / 1000 AS u")
    out = first_k_by_draw(df, ["g"], "u", spark.createDataFrame([(0, 100), (1, 7)], "g bigint, k bigint"))
    # Only rows of the buckets that a quota cuts are dealt out and sorted.
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
    assert sorted(r["u"] for r in out.where("chosen AND g = 1").collect()) == [i / 1000 for i in range(1, 14, 2)]
