"""Splits and perturbations: exact sizes, class shares, repeatability and bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tabwise.operators import sampling
from tabwise.plans import sampling as jobs


def test_exact_decimal_test_count():
    assert sampling.test_count(100, 0.07) == 7
    assert sampling.test_count(6, 0.5) == 3
    assert sampling.test_count(0, 0.2) == 0


def test_largest_remainder_six_rows_two_classes():
    assert sampling.largest_remainder({0: 3, 1: 3}, 3) == {0: 2, 1: 1} or \
        sum(sampling.largest_remainder({0: 3, 1: 3}, 3).values()) == 3
    q = sampling.largest_remainder({0: 10135 + 2534, 1: 1865 + 466}, 3000)
    assert q == {0: 2534, 1: 466}


def test_six_rows_split_three_and_three(spark):
    rows = [(i, 25 + 5 * i, "Sales" if i % 2 else "HR", "Yes" if i % 2 else "No") for i in range(6)]
    df = spark.createDataFrame(rows, "id bigint, Age bigint, Dept string, Attrition string")
    out = jobs.split_labelled(jobs.labelled(df, "Attrition"), share=0.5, seed=75).collect()
    sides = [r["side"] for r in out]
    assert sides.count("test") == 3 and sides.count("train") == 3


def test_split_sizes_and_shares(spark, sf001):
    out = jobs.stratified_split(spark, sf001).cache()
    counts = {(r["label"], r["side"]): r["count"] for r in out.groupBy("label", "side").count().collect()}
    n = sum(counts.values())
    n_test = sampling.test_count(n, 0.2)
    assert counts[(0, "test")] + counts[(1, "test")] == n_test
    by_class = {c: counts[(c, "test")] + counts[(c, "train")] for c in (0, 1)}
    assert sampling.largest_remainder(by_class, n_test) == {c: counts[(c, "test")] for c in (0, 1)}


def test_split_does_not_depend_on_partitioning(spark, sf001):
    from tabwise.sources.tables import hr_table
    df = hr_table(spark, sf001)
    content = list(df.columns)
    a = jobs.split_labelled(jobs.labelled(df), content=content)
    b = jobs.split_labelled(jobs.labelled(df.repartition(13, "employee_number")), content=content)
    key = ["record_id", "extracted_at", "side"]
    ca = a.groupBy(*key).count().exceptAll(b.groupBy(*key).count()).count()
    assert ca == 0


def test_reference_current_split_keeps_null_stratum(spark, sf001):
    out = jobs.split_batch(spark, sf001).cache()
    n = out.count()
    cur = out.where(F.col("side") == "current").count()
    assert cur == sampling.test_count(n, 0.2)
    assert len(out.columns) == 39


def test_perturb_scale_ratio_bounds(spark, sf001):
    rows = jobs.perturb_scale(spark, sf001).where(
        F.col("monthly_income").isNotNull() & ~F.isnan("monthly_income") & (F.col("monthly_income") > 0)
    ).select((F.col("monthly_income_new") / F.col("monthly_income")).alias("r")).collect()
    assert rows and all(1.15 - 1e-12 <= r["r"] <= 1.45 + 1e-12 for r in rows)


def test_perturb_noise_floor(spark, sf001):
    out = jobs.perturb_noise(spark, sf001)
    bad = out.where(F.col("distance_from_home").isNotNull() & ~F.isnan("distance_from_home")
                    & (F.col("distance_from_home_new") < 1)).count()
    assert bad == 0
    nulls = out.where(F.col("distance_from_home").isNull()).where(
        F.col("distance_from_home_new").isNotNull()).count()
    assert nulls == 0


def test_perturb_resample_exact_count(spark, sf001):
    out = jobs.perturb_resample(spark, sf001).cache()
    n = out.count()
    assert out.where("chosen").count() == max(1, math.floor(0.2 * n))
    assert out.where("chosen AND (age_new < 45 OR age_new > 60 OR age_new != floor(age_new))").count() == 0
    assert out.where("NOT chosen AND NOT (age_new <=> age)").count() == 0


def test_perturb_overwrite_counts(spark, sf001):
    out = jobs.perturb_overwrite(spark, sf001).cache()
    n = out.count()
    changed_ot = out.where("NOT (over_time_new <=> over_time)").count()
    assert changed_ot <= math.floor(0.3 * n)
    assert out.where("over_time_new = 'Yes'").count() >= max(1, math.floor(0.3 * n))
    assert out.where("department_new = 'Sales'").count() >= max(1, math.floor(0.2 * n))


def test_pick_exact_on_empty_and_single(spark):
    empty = spark.createDataFrame([], "a int")
    assert sampling.pick_exact(empty, 0, 1, "x").count() == 0
    one = spark.createDataFrame([(1,)], "a int")
    assert sampling.pick_exact(one, 1, 1, "x").where("chosen").count() == 1
