"""Jobs over the experiment-tracking store: current metrics, rankings, gates, run table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.operators import runs as ops
from tabwise.sources import runstore
from tabwise.sources.tables import checkpointed, output_dir, read_table, work_dir

DEFAULT_EXPERIMENT = "attrition-nightly"
DEFAULT_METRIC = "f1"


class GateFailed(RuntimeError):
    """Raised by strict gate jobs when a run misses a metric floor."""


def _store(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "runs"), read_table(spark, tables_dir, "run_params"),
            read_table(spark, tables_dir, "run_metrics"))


def latest_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current value, step and time of every metric of every run."""
    return ops.latest_metrics(read_table(spark, tables_dir, "run_metrics"))


def run_reproducibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether runs with identical parameters and data logged identical metrics."""
    runs, params, metrics = _store(spark, tables_dir)
    return ops.repeated_runs(runs, params, ops.latest_metrics(metrics))


def _scored(spark, tables_dir, experiment, metric):
    runs, _, metrics = _store(spark, tables_dir)
    return ops.scored_runs(runs, ops.latest_metrics(metrics), experiment, metric)


def rank_runs(spark: SparkSession, tables_dir: str, experiment: str = DEFAULT_EXPERIMENT,
              metric: str = DEFAULT_METRIC) -> DataFrame:
    """Finished runs of one experiment ranked by one metric, best first."""
    r = ops.ranked_runs(_scored(spark, tables_dir, experiment, metric))
    return r.select("rank", "run_id", "run_name", "model_type", "value")


def top_runs(spark: SparkSession, tables_dir: str, experiment: str = DEFAULT_EXPERIMENT,
             metric: str = DEFAULT_METRIC, n: int = 5) -> DataFrame:
    """The first N ranked runs of one experiment."""
    if n < 1:
        raise ops.RunQueryError("N must be at least 1")
    r = _scored(spark, tables_dir, experiment, metric)
    return ops.top_runs(r, n).select("rank", "run_id", "model_type", "value")


def best_run(spark: SparkSession, tables_dir: str, metric: str = DEFAULT_METRIC) -> DataFrame:
    """The best finished run of every experiment."""
    runs, _, metrics = _store(spark, tables_dir)
    return ops.best_runs(runs, ops.latest_metrics(metrics), metric)


def run_summary(spark: SparkSession, tables_dir: str, experiment: str = DEFAULT_EXPERIMENT,
                metric: str = DEFAULT_METRIC) -> DataFrame:
    """Each ranked run with its ranking value and all its non-NaN current metrics."""
    runs, _, metrics = _store(spark, tables_dir)
    latest = ops.latest_metrics(metrics)
    r = ops.scored_runs(runs, latest, experiment, metric)
    maps = ops.metric_maps(latest)
    j = r.join(maps, "run_id", "left")
    return j.select("run_id", "run_name", "model_type", "value",
                    F.coalesce("metrics", F.create_map().cast("map<string,double>")).alias("metrics"))


def runs_by_model_type(spark: SparkSession, tables_dir: str, experiment: str = DEFAULT_EXPERIMENT,
                       metric: str = DEFAULT_METRIC) -> DataFrame:
    """Mean, best and count of the ranking metric per model family."""
    r = _scored(spark, tables_dir, experiment, metric)
    return ops.by_model_type(r).select("position", "model_type", "mean_value", "max_value", "run_count")


def runs_by_config(spark: SparkSession, tables_dir: str, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Per experiment and configuration: runs, finished, valued, mean and best metric."""
    runs, _, metrics = _store(spark, tables_dir)
    return ops.by_config(runs, ops.latest_metrics(metrics), metric)


def analyze_runs(spark: SparkSession, tables_dir: str, experiment: str = DEFAULT_EXPERIMENT,
                 metric: str = DEFAULT_METRIC, n: int = 5) -> DataFrame:
    """Ranked count, top N, best run and per-family summary of one experiment, as sections."""
    if n < 1:
        raise ops.RunQueryError("N must be at least 1")
    r = checkpointed(_scored(spark, tables_dir, experiment, metric).select("run_id", "model_type", "value"))
    null_s, null_d, null_l = (F.lit(None).cast(t) for t in ("string", "double", "bigint"))
    total = r.agg(F.count(F.lit(1)).cast("bigint").alias("run_count")).select(
        F.lit("total").alias("section"), F.lit(1).alias("position"), null_s.alias("run_id"),
        null_s.alias("model_type"), null_d.alias("value"), null_d.alias("mean_value"), "run_count")
    top = ops.top_runs(r, n).select(F.lit("top").alias("section"), F.col("rank").alias("position"),
                                    "run_id", "model_type", "value", null_d.alias("mean_value"),
                                    null_l.alias("run_count"))
    best = ops.top_runs(r, 1).select(F.lit("best").alias("section"), F.col("rank").alias("position"),
                                     "run_id", "model_type", "value", null_d.alias("mean_value"),
                                     null_l.alias("run_count"))
    fam = ops.by_model_type(r).select(F.lit("family").alias("section"), "position",
                                      null_s.alias("run_id"), "model_type",
                                      F.col("max_value").alias("value"), "mean_value", "run_count")
    return total.unionByName(top).unionByName(best).unionByName(fam)


def threshold_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished runs' metrics strictly below their configuration's floor."""
    runs, _, metrics = _store(spark, tables_dir)
    configs = read_table(spark, tables_dir, "model_configs")
    return ops.threshold_failures(runs, ops.latest_metrics(metrics), configs)


def quality_gate(spark: SparkSession, tables_dir: str, strict: bool = True,
                 out: str | None = None) -> DataFrame:
    """Writes one passed/failed row per finished run; strict mode then raises on any failure."""
    runs, _, metrics = _store(spark, tables_dir)
    configs = read_table(spark, tables_dir, "model_configs")
    fails = ops.threshold_failures(runs, ops.latest_metrics(metrics), configs)
    gate = ops.quality_gate(runs, fails)
    out = output_dir(spark, out, "quality_gate")
    gate.write.mode("errorifexists").parquet(out)
    written = spark.read.parquet(out)
    if strict:
        failed = written.where(~F.col("passed")).count()
        if failed:
            raise GateFailed(f"{failed} runs missed a metric floor; see {out}")
    return written


def assemble_run_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Writes the wide run table partitioned by experiment and returns it."""
    runs, params, metrics = _store(spark, tables_dir)
    table = ops.run_table(runs, params, ops.latest_metrics(metrics))
    out = output_dir(spark, out, "run_table")
    runstore.write_run_table(table, out)
    return runstore.read_run_table(spark, out)


def log_config_params(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Flattens each configuration into parameter rows and appends them to the run store."""
    configs = read_table(spark, tables_dir, "model_configs")
    rows = ops.flatten_params(configs, "config_name", ["title"],
                              {f: f"metrics.{m}" for m, f in ops.FLOOR_METRICS.items()})
    store = store or work_dir(spark, "config_params")
    rows.write.mode("append").parquet(store)
    return rows


_LATEST = """(SELECT run_id, key, arg_max(value, (logged_at, step)) AS value,
                   arg_max(step, (logged_at, step)) AS step, max(logged_at) AS logged_at
            FROM run_metrics GROUP BY run_id, key)"""


def _value_sql(metric: str) -> str:
    return (f"(SELECT r.*, CASE WHEN isnan(m.value) THEN NULL ELSE m.value END AS value FROM runs r "
            f"LEFT JOIN {_LATEST} m ON m.run_id = r.run_id AND m.key = '{metric}')")


LATEST_RUN_METRICS_SQL = f"SELECT * FROM {_LATEST}"

_RANKED = f"""(SELECT row_number() OVER (ORDER BY value DESC, run_id ASC)::INT AS rank, *
              FROM {_value_sql('f1')} WHERE status = 'FINISHED'
              AND experiment_name = 'attrition-nightly' AND value IS NOT NULL)"""

RANKED_RUNS_SQL = f"SELECT rank, run_id, run_name, model_type, value FROM {_RANKED}"

TOP_FIVE_RUNS_SQL = f"SELECT rank, run_id, model_type, value FROM {_RANKED} WHERE rank <= 5"

BEST_RUN_PER_EXPERIMENT_SQL = f"""
SELECT experiment_name, arg_min(run_id, (-value, run_id)) AS run_id,
       arg_min(run_name, (-value, run_id)) AS run_name,
       arg_min(model_type, (-value, run_id)) AS model_type, max(value) AS value,
       count(*)::BIGINT AS ranked_runs
FROM {_value_sql('f1')} WHERE status = 'FINISHED' AND value IS NOT NULL
GROUP BY experiment_name
"""

RANKED_RUN_SUMMARY_SQL = f"""
SELECT r.run_id, r.run_name, r.model_type, r.value,
       coalesce((SELECT map_from_entries(list((m.key, m.value))) FROM {_LATEST} m
                 WHERE m.run_id = r.run_id AND NOT isnan(m.value)), MAP {{}}) AS metrics
FROM {_RANKED} r
"""

FAMILY_SUMMARY_SQL = f"""
SELECT row_number() OVER (ORDER BY max(value) DESC, coalesce(model_type, 'Unknown'))::INT AS position,
       coalesce(model_type, 'Unknown') AS model_type, avg(value) AS mean_value, max(value) AS max_value,
       count(*)::BIGINT AS run_count
FROM {_RANKED} GROUP BY coalesce(model_type, 'Unknown')
"""

CONFIG_SUMMARY_SQL = f"""
SELECT experiment_name, config_name, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE status = 'FINISHED')::BIGINT AS finished,
       count(*) FILTER (WHERE status = 'FINISHED' AND value IS NOT NULL)::BIGINT AS valued,
       avg(value) FILTER (WHERE status = 'FINISHED') AS mean_value,
       max(value) FILTER (WHERE status = 'FINISHED') AS max_value
FROM {_value_sql('f1')} GROUP BY experiment_name, config_name
"""

RUN_COMPARISON_SQL = f"""
SELECT 'total' AS section, 1 AS position, NULL AS run_id, NULL AS model_type, NULL::DOUBLE AS value,
       NULL::DOUBLE AS mean_value, count(*)::BIGINT AS run_count FROM {_RANKED}
UNION ALL SELECT 'top', rank, run_id, model_type, value, NULL, NULL FROM {_RANKED} WHERE rank <= 5
UNION ALL SELECT 'best', rank, run_id, model_type, value, NULL, NULL FROM {_RANKED} WHERE rank = 1
UNION ALL SELECT 'family', position, NULL, model_type, max_value, mean_value, run_count
          FROM ({FAMILY_SUMMARY_SQL})
"""

_FLOORS = """(SELECT config_name, metric, floor FROM (
    SELECT config_name, 'accuracy' AS metric, accuracy_floor AS floor FROM model_configs
    UNION ALL SELECT config_name, 'f1', f1_floor FROM model_configs
    UNION ALL SELECT config_name, 'precision', precision_floor FROM model_configs
    UNION ALL SELECT config_name, 'recall', recall_floor FROM model_configs) WHERE floor IS NOT NULL)"""

METRIC_FLOOR_FAILURES_SQL = f"""
SELECT r.run_id, m.key AS metric, floor(m.value * 10000 + 0.5) / 10000 AS value, f.floor
FROM runs r JOIN {_LATEST} m ON m.run_id = r.run_id
JOIN {_FLOORS} f ON f.config_name = r.config_name AND f.metric = m.key
WHERE r.status = 'FINISHED' AND NOT isnan(m.value)
  AND floor(m.value * 10000 + 0.5) / 10000 < f.floor
"""

RUN_GATE_SQL = f"""
SELECT r.run_id, r.experiment_name, count(f.run_id)::BIGINT AS failures, count(f.run_id) = 0 AS passed
FROM runs r LEFT JOIN ({METRIC_FLOOR_FAILURES_SQL}) f ON f.run_id = r.run_id
WHERE r.status = 'FINISHED' GROUP BY r.run_id, r.experiment_name
"""

RUN_TABLE_SQL = f"""
SELECT r.run_id, r.experiment_name, r.run_name, r.model_type, r.status, r.data_version,
       coalesce((SELECT map_from_entries(list((p.key, p.value))) FROM run_params p WHERE p.run_id = r.run_id),
                MAP {{}}) AS params,
       coalesce((SELECT map_from_entries(list((m.key, m.value))) FROM {_LATEST} m WHERE m.run_id = r.run_id),
                MAP {{}}) AS metrics
FROM runs r
"""


def _param_text(c: str, kind: str) -> str:
    if kind == "list":
        text = f"'[' || array_to_string(list_transform({c}, lambda x: '\"' || x || '\"'), ', ') || ']'"
    else:
        text = f"CAST({c} AS VARCHAR)"
    return f"coalesce({text}, 'None')"


_PARAM_COLUMNS = (("model_type", "text", "model_type"), ("n_estimators", "int", "n_estimators"),
                  ("max_depth", "int", "max_depth"), ("learning_rate", "double", "learning_rate"),
                  ("subsample", "double", "subsample"), ("c", "double", "c"),
                  ("penalty", "text", "penalty"), ("l1_ratio", "double", "l1_ratio"),
                  ("solver", "text", "solver"), ("max_iter", "int", "max_iter"),
                  ("class_weight", "text", "class_weight"), ("features_to_drop", "list", "features_to_drop"),
                  ("test_size", "double", "test_size"), ("random_state", "int", "random_state"),
                  ("accuracy_floor", "double", "metrics.accuracy"), ("f1_floor", "double", "metrics.f1"),
                  ("precision_floor", "double", "metrics.precision"),
                  ("recall_floor", "double", "metrics.recall"))

CONFIG_PARAMETER_ROWS_SQL = " UNION ALL ".join(
    f"SELECT config_name, '{key}' AS key, {_param_text(c, kind)} AS value FROM model_configs"
    for c, kind, key in _PARAM_COLUMNS)

REPEATED_RUN_METRICS_SQL = f"""
WITH settings AS (SELECT run_id, list_sort(list(DISTINCT {{'k': key, 'v': value}})) AS settings FROM run_params GROUP BY run_id),
     members AS (SELECT r.run_id, min(r.run_id) OVER (PARTITION BY r.data_version, s.settings) AS first_run_id
                 FROM runs r JOIN settings s ON s.run_id = r.run_id
                 WHERE r.status = 'FINISHED' AND r.data_version IS NOT NULL)
SELECT first_run_id, m.key AS metric, count(*) AS run_count, count(DISTINCT m.value) AS distinct_values,
       min(m.value) AS min_value, max(m.value) AS max_value, count(DISTINCT m.value) = 1 AS reproducible
FROM members JOIN {_LATEST} m ON m.run_id = members.run_id
WHERE NOT isnan(m.value) GROUP BY first_run_id, m.key HAVING count(*) > 1
"""
