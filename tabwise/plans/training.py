"""Training jobs: model input, fitting, scoring new batches, the experiment suite and CI run."""

from __future__ import annotations

import datetime
import json
import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from contextlib import closing
from functools import cached_property
from typing import Any

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.operators import evaluation, models, quality
from tabwise.operators import runs as run_ops
from tabwise.plans.quality import REQUIRED_COLUMNS, ValidationError, validation_rules
from tabwise.plans.sampling import SPLIT_SEED, TEST_SHARE, labelled, split_labelled
from tabwise.sources import runstore
from tabwise.sources.tables import (checkpointed, ensure_checkpoint_dir, fresh_dir, hr_table, load_spec,
                                    partitions_for, read_table, work_dir)

TRAIN_BATCH = "2026-12"
HISTORY_BATCH = "2026-05"
SUITE_EXPERIMENT = "attrition-suite"
CI_CONFIG = "lr_weaker_regularization"
KEYS = ["record_id", "extracted_at"]
SUITE_METRICS = ("accuracy", "precision", "recall", "f1")


class GateFailed(RuntimeError):
    """Raised by strict training jobs when a run misses a metric floor."""


def _configs(spark, tables_dir) -> dict:
    return models.config_rows(read_table(spark, tables_dir, "model_configs"))


def run_store(spark: SparkSession) -> str:
    """The session's run store, in the shared folder; run queries take it as their tables folder."""
    return work_dir(spark, "run_store")


def fit_preparation(df: DataFrame, spec, drop=()) -> models.FeaturePrepModel:
    """Fills and levels learnt over the given rows (all kept rows, as the suite does).

    Columns in ``drop`` (a configuration's ``features_to_drop``) are not features.
    """
    unknown = [c for c in drop if c not in df.columns]
    if unknown:
        raise ValueError(f"features to drop are not columns of the table: {unknown}")
    prep = models.FeaturePrep(numeric=[c for c in spec.numeric if c not in drop],
                              categorical=[c for c in spec.categorical if c not in drop],
                              target=spec.target)
    return prep.fit(df)


def feature_table(spark: SparkSession, tables_dir: str, batch: str | None = None) -> DataFrame:
    """Model input: label and a map of cleaned numeric and one-hot features per labelled row."""
    spec = load_spec(spark, tables_dir)
    rows = labelled(hr_table(spark, tables_dir, batch), spec.target)
    prep = fit_preparation(rows, spec)
    return rows.select(*KEYS, "label", prep.feature_map(rows).alias("features"))


class Prepared:
    """Labelled rows of one batch with side, prepared features, saved and persisted once.

    A fit is hundreds of short jobs over these rows. Every task is sent the
    plan behind its rows, and the plan of the preparation holds all levels of
    all categories; that of saved rows is short.
    """

    def __init__(self, spark, tables_dir, batch, share=TEST_SHARE, seed=SPLIT_SEED, split=True,
                 drop=(), fit_on: str = "all"):
        """``fit_on="train"`` learns fills and levels from the training side only,
        so no statistic of the test rows reaches the model; the default learns
        them from all kept rows."""
        if fit_on not in ("all", "train"):
            raise ValueError("fit_on must be 'all' or 'train'")
        self.spec = load_spec(spark, tables_dir)
        raw = hr_table(spark, tables_dir, batch)
        content = list(raw.columns)
        found = labelled(raw, self.spec.target)
        parts = partitions_for(found.count(), spark.sparkContext.defaultParallelism)
        # The batch is read from the table once; what follows goes over its rows several times.
        found = found.repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = split_labelled(found, share, seed, content) if split else found
            basis = rows.where(F.col("side") == "train") if split and fit_on == "train" else found
            self.prep = fit_preparation(basis, self.spec, drop)
            saved = _materialise(spark, self.prep.transform(rows).coalesce(parts), "prepared")
        finally:
            found.unpersist()
        self.rows = saved.repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
        self.n_features = len(self.prep.feature_names())

    def side(self, name: str) -> DataFrame:
        return self.rows.where(F.col("side") == F.lit(name))

    @cached_property
    def sizes(self) -> dict[str, int]:
        """How many rows each side has."""
        return {r["side"]: r["count"] for r in self.rows.groupBy("side").count().collect()}

    def release(self) -> None:
        self.rows.unpersist()


def _drop(config: dict) -> tuple[str, ...]:
    return tuple(config.get("features_to_drop") or ())


def _model_dir(spark, name: str) -> str:
    return fresh_dir(spark, "models", name)


def _fit(spark, prepared: Prepared, config: dict):
    ensure_checkpoint_dir(spark)
    return models.fit_pipeline(prepared.prep, prepared.side("train"), config)


def _score_prepared(model, df: DataFrame, keep: list[str]) -> DataFrame:
    classifier = model.stages[-1]
    out = classifier.transform(df)
    s = models.score_column(out)
    return out.select(*keep, s.alias("score"), (s >= F.lit(0.5)).cast("int").alias("prediction"))


def _materialise(spark, df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(spark, "outputs", name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def train_classifier(spark: SparkSession, tables_dir: str, config_name: str = "rf_baseline",
                     batch: str = TRAIN_BATCH) -> DataFrame:
    """Prepares, splits and trains one configuration; scores both sides; saves the model."""
    configs = _configs(spark, tables_dir)
    if config_name not in configs:
        raise ValueError(f"unknown configuration {config_name!r}; known: {sorted(configs)}")
    prepared = Prepared(spark, tables_dir, batch, drop=_drop(configs[config_name]))
    try:
        model = _fit(spark, prepared, configs[config_name])
        models.save_model(model, _model_dir(spark, config_name))
        out = _score_prepared(model, prepared.rows, KEYS + ["label", "side"])
        return _materialise(spark, out, f"train_classifier_{config_name}")
    finally:
        prepared.release()


def _fit_and_score_test(spark, tables_dir, config_name, batch):
    configs = _configs(spark, tables_dir)
    prepared = Prepared(spark, tables_dir, batch, drop=_drop(configs[config_name]))
    try:
        model = _fit(spark, prepared, configs[config_name])
        models.save_model(model, _model_dir(spark, config_name))
        out = _score_prepared(model, prepared.side("test"), KEYS + ["label"])
        return _materialise(spark, out, f"fit_{config_name}")
    finally:
        prepared.release()


def fit_random_forest(spark: SparkSession, tables_dir: str, config_name: str = "rf_baseline",
                      batch: str = TRAIN_BATCH) -> DataFrame:
    """A random forest fitted on the training split, scoring the held-out rows."""
    return _fit_and_score_test(spark, tables_dir, config_name, batch)


def fit_boosted_trees(spark: SparkSession, tables_dir: str, config_name: str = "gb_baseline",
                      batch: str = TRAIN_BATCH) -> DataFrame:
    """Gradient-boosted trees fitted on the training split, scoring the held-out rows."""
    return _fit_and_score_test(spark, tables_dir, config_name, batch)


def fit_all_rows(prepared: Prepared, config: dict):
    """The classifier of one configuration fitted on every prepared row, each weighing one."""
    return models.estimator(config, total_weight=float(prepared.rows.count())).fit(prepared.rows)


def fit_logistic(spark: SparkSession, tables_dir: str, config_name: str = "lr_baseline",
                 batch: str = TRAIN_BATCH) -> DataFrame:
    """L2 logistic regression on all labelled rows of a batch; one coefficient per feature."""
    config = _configs(spark, tables_dir)[config_name]
    prepared = Prepared(spark, tables_dir, batch, split=False, drop=_drop(config))
    try:
        fitted = fit_all_rows(prepared, config)
        names = prepared.prep.feature_names()
        coefs = [float(v) for v in fitted.coefficients.toArray()]
        data = list(zip(names, coefs)) + [("(intercept)", float(fitted.intercept))]
    finally:
        prepared.release()
    return spark.createDataFrame(data, "feature string, coefficient double")


def _train_and_save(spark, tables_dir, config_name, batch) -> str:
    configs = _configs(spark, tables_dir)
    prepared = Prepared(spark, tables_dir, batch, drop=_drop(configs[config_name]))
    try:
        model = _fit(spark, prepared, configs[config_name])
    finally:
        prepared.release()
    path = _model_dir(spark, f"{config_name}_{batch}")
    models.save_model(model, path)
    return path


def score_batch(spark: SparkSession, model_path: str, rows: DataFrame) -> DataFrame:
    """Scores raw extract rows with a saved model and its preparation."""
    model = models.load_model(model_path)
    return models.scored(model, rows, KEYS + ["employee_number"])


def predict_scores(spark: SparkSession, tables_dir: str, config_name: str = "lr_baseline",
                   train_batch: str = HISTORY_BATCH, batch: str = "2026-06") -> DataFrame:
    """Attrition probability per row of a new batch, from a model trained and saved on an earlier one."""
    path = _train_and_save(spark, tables_dir, config_name, train_batch)
    return score_batch(spark, path, hr_table(spark, tables_dir, batch)).drop("prediction")


def predict_labels(spark: SparkSession, tables_dir: str, config_name: str = "lr_baseline",
                   train_batch: str = HISTORY_BATCH, batch: str = "2026-06") -> DataFrame:
    """A 0/1 attrition prediction per row of a new batch, from a saved model."""
    path = _train_and_save(spark, tables_dir, config_name, train_batch)
    return score_batch(spark, path, hr_table(spark, tables_dir, batch)).drop("score")


def score_new_records(spark: SparkSession, tables_dir: str, config_name: str = "lr_baseline",
                      train_batch: str = HISTORY_BATCH, batch: str = "2026-07") -> DataFrame:
    """Loads a saved model and preparation, scores a new batch and writes the scores table."""
    path = _train_and_save(spark, tables_dir, config_name, train_batch)
    out = score_batch(spark, path, hr_table(spark, tables_dir, batch))
    return _materialise(spark, out, "scores")


def test_metrics(scored: DataFrame) -> dict:
    """Accuracy, precision, recall and F1 of class 1 on scored test rows, rounded to 4 places."""
    m = evaluation.metric_set(scored.withColumn("_g", F.lit(0)), ["_g"], SUITE_METRICS).collect()
    return {r["metric"]: r["value"] for r in m if r["metric"] in SUITE_METRICS}


def failures(metrics: dict, config: dict) -> list[str]:
    """Metrics strictly below their non-null floor."""
    out = []
    for m, floor_col in run_ops.FLOOR_METRICS.items():
        floor = config.get(floor_col)
        if floor is not None and m in metrics and metrics[m] < floor:
            out.append(m)
    return out


def log_runs(spark: SparkSession, store: str, experiment: str, table: DataFrame, runs: list[tuple[dict, dict]],
             data_version: str, models_dir: str | None = None) -> list[str]:
    """Appends finished runs to the run store and returns their ids.

    ``runs`` holds the configuration and the metrics of each, ``table`` the
    configurations they come from. However many there are, each table of the
    store is written once.
    """
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    ids = [uuid.uuid4().hex for _ in runs]
    note = None if models_dir is None else f"model saved in {models_dir}"
    rows = [(i, experiment, c.get("title"), c["model_type"], c["config_name"], run_ops.FINISHED, now, now, data_version, note)
            for i, (c, _) in zip(ids, runs, strict=True)]
    named = spark.createDataFrame([(i, c["config_name"]) for i, (c, _) in zip(ids, runs, strict=True)], "run_id string, config_name string")
    params = run_ops.flatten_params(table, "config_name", ["title"], {f: f"metrics.{m}" for m, f in run_ops.FLOOR_METRICS.items()})
    metrics = [(i, k, float(v), 0, now) for i, (_, found) in zip(ids, runs, strict=True) for k, v in found.items()]
    runstore.append_runs(store, spark.createDataFrame(rows, runstore.RUNS),
                         params.join(F.broadcast(named), "config_name").select("run_id", "key", "value"),
                         spark.createDataFrame(metrics, runstore.RUN_METRICS))
    return ids


def fit_each(spark: SparkSession, tables_dir: str, batch: str, configs: dict[str, dict],
             use: Callable[[str, PipelineModel, Prepared], Any], parallelism: int = 4) -> Iterator[tuple[str, Any]]:
    """Fits every configuration on the training rows of a batch; yields what ``use`` makes of each model.

    Results come with their configuration's name as they are ready.
    Configurations that drop the same features share one prepared, persisted
    input. Fits are independent Spark jobs; running a few at once keeps the
    executors busy while small fits wait on the driver. Closing the iterator
    early starts no further fit and cancels those that are running.
    """
    by_drop: dict[tuple, list[str]] = {}
    for name, config in configs.items():
        by_drop.setdefault(_drop(config), []).append(name)
    context, tag = spark.sparkContext, f"fits-{uuid.uuid4().hex}"

    def fitted(name: str, prepared: Prepared) -> Any:
        context.addJobTag(tag)
        return use(name, _fit(spark, prepared, configs[name]), prepared)

    for drop, group in by_drop.items():
        prepared = Prepared(spark, tables_dir, batch, drop=drop)
        pool = ThreadPoolExecutor(max_workers=max(1, parallelism))
        started = {pool.submit(fitted, name, prepared): name for name in group}
        try:
            for done in as_completed(started):
                yield started[done], done.result()
        finally:
            pool.shutdown(wait=False, cancel_futures=True)
            # A fit is many jobs, and one that is between two of them has to be met again.
            while running := [f for f in started if not f.done()]:
                context.cancelJobsWithTag(tag)
                wait(running, timeout=0.5)
            prepared.release()


def train_suite(spark: SparkSession, tables_dir: str, batch: str = TRAIN_BATCH,
                experiment: str = SUITE_EXPERIMENT, strict: bool = True,
                configs: list[str] | None = None, parallelism: int = 4,
                stop_early: bool = False, store: str | None = None) -> DataFrame:
    """Trains, evaluates, logs and gates every configuration on one batch.

    Validates and profiles the input first, prepares and persists it once,
    fits one MLlib model per configuration, saves each with its preparation
    and appends one run per configuration to the run store (by default that
    of the session). With ``strict`` the job raises after logging when any
    run misses a floor. With ``stop_early`` it raises at the first such run,
    which is logged, and neither starts nor finishes the others.
    """
    spec = load_spec(spark, tables_dir)
    raw = hr_table(spark, tables_dir, batch)
    rules = validation_rules(raw, spec, REQUIRED_COLUMNS).where(
        F.col("rule").isin("column_present", "non_empty") & ~F.col("passed")).collect()
    if rules:
        raise ValidationError(f"input fails required checks: {[r['rule'] for r in rules]}")
    profile = quality.quality_report(raw).first().asDict()
    profile["ranges"] = {r["column_name"]: (r["min_value"], r["max_value"])
                         for r in quality.numeric_ranges(raw, list(spec.numeric)).collect()}
    spark.createDataFrame([(json.dumps(profile, sort_keys=True),)], "value string").write.text(
        fresh_dir(spark, "profiles", experiment))
    data_version = quality.table_fingerprint(raw).first()["fingerprint"]
    table = read_table(spark, tables_dir, "model_configs")
    all_configs = models.config_rows(table)
    names = configs or sorted(all_configs)
    store = store or run_store(spark)

    def tested(name: str, model, prepared: Prepared) -> tuple:
        path = _model_dir(spark, os.path.join(experiment, name))
        models.save_model(model, path)
        return test_metrics(_score_prepared(model, prepared.side("test"), ["label"])), prepared.sizes, prepared.n_features, path

    results = []
    with closing(fit_each(spark, tables_dir, batch, {n: all_configs[n] for n in names}, tested, parallelism)) as fits:
        for name, (metrics, size, width, path) in fits:
            config = all_configs[name]
            sizes = {"train_size": size.get("train", 0), "test_size": size.get("test", 0), "n_features": width}
            log_runs(spark, store, experiment, table, [(config, metrics | sizes)], data_version, path)
            failed = failures(metrics, config)
            if failed and stop_early:
                raise GateFailed(f"{name} missed floors: {failed}")
            results.append((name, config["model_type"], *sizes.values(), *[metrics.get(m) for m in SUITE_METRICS], not failed))
    out = spark.createDataFrame(sorted(results), "config_name string, model_type string, train_size bigint, "
                                                 "test_size bigint, n_features bigint, accuracy double, "
                                                 "precision double, recall double, f1 double, passed boolean")
    out = _materialise(spark, out, "train_suite")
    if strict and any(not r[-1] for r in results):
        raise GateFailed(f"runs missed a floor: {sorted(r[0] for r in results if not r[-1])} "
                         f"(input profile {profile})")
    return out


def suite_report(spark: SparkSession, tables_dir: str, batch: str = TRAIN_BATCH, metric: str = "f1",
                 strict: bool = False, configs: list[str] | None = None, store: str | None = None) -> DataFrame:
    """Runs the suite as a new experiment and ranks what it has logged, with the figures of each model family.

    The ranking reads the run store alone. With ``strict`` the suite stops at
    the first run that misses a floor, and the job fails.
    """
    store, experiment = store or run_store(spark), f"{SUITE_EXPERIMENT}-{uuid.uuid4().hex}"
    train_suite(spark, tables_dir, batch, experiment, strict, configs, stop_early=strict, store=store)
    runs, params, metrics = runstore.read_runs(spark, store)
    latest = run_ops.latest_metrics(metrics)
    # One row per configuration of the suite from here on.
    found = checkpointed(run_ops.ranked_runs(run_ops.scored_runs(runs, latest, experiment, metric)))
    families = found.groupBy("model_type").agg(F.count(F.lit(1)).alias("family_runs"), F.avg("value").alias("family_mean"),
                                               F.max("value").alias("family_best"))
    return (found.join(families, "model_type").join(run_ops.missed_floors(params, latest), "run_id", "left")
            .select("rank", "run_id", "config_name", "model_type", "value", F.col("missed").isNull().alias("passed"),
                    "family_runs", "family_mean", "family_best"))


def ci_validation_run(spark: SparkSession, tables_dir: str, batch: str = TRAIN_BATCH,
                      config_name: str = CI_CONFIG, strict: bool = True) -> DataFrame:
    """Trains one configuration, saves model and metrics JSON, logs the run and gates it.

    The saved model is reloaded and must score the test rows identically.
    With ``strict`` the job raises when a metric misses its floor.
    """
    table = read_table(spark, tables_dir, "model_configs")
    config = models.config_rows(table)[config_name]
    raw = hr_table(spark, tables_dir, batch)
    data_version = quality.table_fingerprint(raw).first()["fingerprint"]
    prepared = Prepared(spark, tables_dir, batch, drop=_drop(config))
    try:
        sizes = prepared.sizes
        model = _fit(spark, prepared, config)
        path = _model_dir(spark, os.path.join("ci", config_name))
        models.save_model(model, path)
        test_raw = prepared.side("test").drop("features", "label")
        first = models.scored(model, test_raw, KEYS)
        again = models.scored(models.load_model(path), test_raw, KEYS)
        mismatch = first.exceptAll(again).count() + again.exceptAll(first).count()
        if mismatch:
            raise RuntimeError("the reloaded model scores differently")
        metrics = test_metrics(_score_prepared(model, prepared.side("test"), ["label"]))
    finally:
        prepared.release()
    failed = failures(metrics, config)
    passed = not failed
    values = {"train_size": float(sizes.get("train", 0)), "test_size": float(sizes.get("test", 0)),
              "n_features": float(prepared.n_features), **metrics}
    out_dir = fresh_dir(spark, "ci", config_name)
    doc = spark.createDataFrame([(json.dumps(values, sort_keys=True),)], "value string")
    doc.coalesce(1).write.mode("errorifexists").text(os.path.join(out_dir, "metrics.json"))
    log_runs(spark, run_store(spark), "attrition-ci", table, [(config, values)], data_version, path)
    rows = spark.createDataFrame([(k, float(v), passed) for k, v in values.items()],
                                 "metric string, value double, passed boolean")
    if strict and not passed:
        raise GateFailed(f"{config_name} missed floors: {failed}")
    return rows
