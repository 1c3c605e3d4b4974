"""Model jobs: logistic coefficients against a Newton solve, scoring laws, saved models."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from tabwise.operators import sampling as sampling_ops
from tabwise.plans import sampling, training
from tabwise.sources.tables import hr_table, partitions_for


def newton_logistic(x: np.ndarray, y01: np.ndarray, c: float, iters: int = 200):
    """Minimises sum log(1 + exp(-y (w.x + b))) + |w|^2 / (2C); the intercept is not penalised.

    Solved in column-scaled coordinates v = w * s (same optimum, with the
    penalty on v / s), which keeps the Newton steps well conditioned.
    """
    n, d = x.shape
    scale = x.std(axis=0)
    scale[scale == 0] = 1.0
    xa = np.hstack([x / scale, np.ones((n, 1))])
    pen = np.append(1.0 / (c * scale ** 2), 0.0)
    beta = np.zeros(d + 1)
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-(xa @ beta)))
        grad = xa.T @ (p - y01) + pen * beta
        hess = (xa * (p * (1 - p))[:, None]).T @ xa + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return beta[:-1] / scale, beta[-1]


def test_logistic_coefficients_match_newton(spark, sf001):
    got = {r["feature"]: r["coefficient"] for r in training.fit_logistic(spark, sf001).collect()}
    prepared = training.Prepared(spark, sf001, training.TRAIN_BATCH, split=False)
    try:
        rows = prepared.rows.select(vector_to_array("features").alias("f"), "label").collect()
        names = prepared.prep.feature_names()
    finally:
        prepared.release()
    x = np.array([r["f"] for r in rows])
    y = np.array([r["label"] for r in rows], dtype=float)
    w, b = newton_logistic(x, y, c=1.0)
    expected = dict(zip(names, w)) | {"(intercept)": b}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert abs(got[k] - v) <= max(1e-3 * abs(v), 1e-6), (k, got[k], v)
    constant = [n for i, n in enumerate(names) if np.ptp(x[:, i]) == 0]
    assert constant and all(got[n] == 0.0 for n in constant)


def test_train_classifier_sides(spark, sf001):
    out = training.train_classifier(spark, sf001, "lr_baseline").cache()
    split = sampling.stratified_split(spark, sf001)
    n = out.count()
    test = out.where(F.col("side") == "test").count()
    batch_rows = sampling.labelled(hr_table(spark, sf001, training.TRAIN_BATCH)).count()
    assert n == batch_rows and test == sampling_ops.test_count(n, 0.2)
    assert out.where("score < 0 OR score > 1 OR prediction != CAST(score >= 0.5 AS INT)").count() == 0
    assert split.count() > 0


def test_predictions_cover_every_row(spark, sf001):
    scores = training.predict_scores(spark, sf001).cache()
    labels = training.predict_labels(spark, sf001).cache()
    batch = hr_table(spark, sf001, "2026-06")
    assert scores.count() == labels.count() == batch.count()
    assert scores.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    assert labels.where("prediction IS NULL").count() == 0


def test_unseen_levels_give_zero_indicators(spark, sf001):
    prepared = training.Prepared(spark, sf001, training.HISTORY_BATCH, split=False)
    prep = prepared.prep
    prepared.release()
    # A made-up department value that training never saw.
    base = hr_table(spark, sf001, training.HISTORY_BATCH).limit(1)
    df = base.withColumn("department", F.lit("Quantum Ops"))
    feats = df.select(prep.feature_map(df).alias("m")).first()["m"]
    assert all(v == 0.0 for k, v in feats.items() if k.startswith("department_"))


def test_feature_map_equals_training_vector(spark, sf001):
    prepared = training.Prepared(spark, sf001, training.TRAIN_BATCH, split=False)
    try:
        names = prepared.prep.feature_names()
        rows = prepared.rows.select(vector_to_array("features").alias("f"),
                                    prepared.prep.feature_map(prepared.rows).alias("m")).limit(200).collect()
    finally:
        prepared.release()
    for r in rows:
        assert r["m"] == dict(zip(names, r["f"]))


def test_training_rows_lie_in_few_partitions(spark, sf001):
    assert [partitions_for(n, 12) for n in (0, 9_999, 97_000, 5_800_000)] == [1, 1, 12, 58]
    prepared = training.Prepared(spark, sf001, training.TRAIN_BATCH)
    try:
        assert prepared.rows.rdd.getNumPartitions() == 1
        assert prepared.rows.count() == sampling.labelled(hr_table(spark, sf001, training.TRAIN_BATCH)).count()
    finally:
        prepared.release()


def test_fits_start_from_saved_rows(spark, sf001):
    prepared = training.Prepared(spark, sf001, training.TRAIN_BATCH)
    try:
        # Tasks are sent what lies behind their rows: neither the steps that prepared them nor the names of levels.
        assert prepared.rows.rdd.toDebugString().decode().count("ShuffledRowRDD") <= 1
        places = prepared.rows.schema["features"].metadata["ml_attr"]["attrs"]
        assert sum(len(p) for p in places.values()) == prepared.n_features
        assert len(places["binary"]) == prepared.n_features - len(prepared.spec.numeric)
        assert "Sales" not in prepared.rows.schema["features"].json()
    finally:
        prepared.release()
