"""Experiment runs: current metric values, rankings, family summaries and gates.

The tracking store is three tables: ``runs`` (one row per run), ``run_params``
(one row per run and parameter) and ``run_metrics`` (the logged history,
possibly with repeats and later re-logs). A run's current value of a metric
is its latest logged one: latest ``logged_at``, then highest ``step``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwise.functions.columns import double_text, round_half_up
from tabwise.functions.ordered import ranked

FINISHED = "FINISHED"
FLOOR_METRICS = {"accuracy": "accuracy_floor", "f1": "f1_floor",
                 "precision": "precision_floor", "recall": "recall_floor"}


class RunQueryError(ValueError):
    """A run query that cannot be answered, with the reason in its message."""


def latest_metrics(run_metrics: DataFrame) -> DataFrame:
    """(run_id, key, value, step, logged_at): the latest logged row per run and key."""
    latest = run_metrics.groupBy("run_id", "key").agg(
        F.max_by(F.struct("value", "step", "logged_at"), F.struct("logged_at", "step")).alias("_r"))
    return latest.select("run_id", "key", F.col("_r.value").alias("value"),
                         F.col("_r.step").alias("step"), F.col("_r.logged_at").alias("logged_at"))


def metric_values(runs: DataFrame, latest: DataFrame, metric: str) -> DataFrame:
    """Runs with ``value``: the run's current value of ``metric``, NaN as NULL."""
    m = latest.where(F.col("key") == F.lit(metric)).select(
        "run_id", F.when(~F.isnan("value"), F.col("value")).alias("value"))
    return runs.join(m, "run_id", "left")


def repeated_runs(runs: DataFrame, params: DataFrame, latest: DataFrame) -> DataFrame:
    """Per group of finished runs with equal data and parameters, and per metric: how far their values agree.

    Runs without a data version or parameters are left out, as are metrics
    that fewer than two runs of a group have.
    """
    done = runs.where((F.col("status") == FINISHED) & F.col("data_version").isNotNull()).select("run_id", "data_version")
    settings = F.to_json(F.sort_array(F.collect_set(F.struct("key", "value"))))
    alike = ["data_version", "settings"]
    found = done.join(params.groupBy("run_id").agg(F.sha2(settings, 256).alias("settings")), "run_id")
    first = found.groupBy(*alike).agg(F.min("run_id").alias("first_run_id"))
    values = latest.where(F.col("value").isNotNull() & ~F.isnan("value")).select("run_id", F.col("key").alias("metric"), "value")
    return (found.join(first, alike).join(values, "run_id").groupBy("first_run_id", "metric").agg(
        F.count(F.lit(1)).alias("run_count"), F.count_distinct("value").alias("distinct_values"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
        .where("run_count > 1").withColumn("reproducible", F.col("distinct_values") == 1))


def _check_ranking(runs: DataFrame, latest: DataFrame, experiment: str, metric: str) -> None:
    known = runs.select("experiment_name").distinct()
    stats = runs.where(F.col("experiment_name") == F.lit(experiment)).join(
        latest.where(F.col("key") == F.lit(metric)).select(
            "run_id", F.lit(True).alias("_logged"),
            F.when(~F.isnan("value"), F.col("value")).alias("_v")), "run_id", "left").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == FINISHED).alias("finished"),
        F.count_if((F.col("status") == FINISHED) & F.col("_logged").isNotNull()).alias("logged"),
        F.count_if((F.col("status") == FINISHED) & F.col("_v").isNotNull()).alias("valued")).first()
    if stats["runs"] == 0:
        names = sorted(r[0] for r in known.collect())
        raise RunQueryError(f"unknown experiment {experiment!r}; known experiments: {names}")
    if stats["finished"] == 0:
        raise RunQueryError(f"experiment {experiment!r} has no finished runs")
    if stats["logged"] == 0:
        raise RunQueryError(f"metric {metric!r} was never logged for experiment {experiment!r}")
    if stats["valued"] == 0:
        raise RunQueryError(f"metric {metric!r} is null for every finished run of {experiment!r}")


def scored_runs(runs: DataFrame, latest: DataFrame, experiment: str, metric: str) -> DataFrame:
    """Finished runs of one experiment that have a ``value`` of ``metric``; an error says why if there are none."""
    _check_ranking(runs, latest, experiment, metric)
    finished = runs.where((F.col("experiment_name") == F.lit(experiment)) & (F.col("status") == FINISHED))
    return metric_values(finished, latest, metric).where(F.col("value").isNotNull())


def ranked_runs(scored: DataFrame) -> DataFrame:
    """``scored`` with ``rank``: 1 is the highest value, ties go to the smaller run_id.

    Rows are dealt out by ranges of value and run_id together, so runs that
    all tie are still shared by many tasks.
    """
    return ranked(scored, [F.desc("value"), F.asc("run_id")], "rank").withColumn("rank", F.col("rank").cast("int"))


def top_runs(scored: DataFrame, n: int) -> DataFrame:
    """The first ``n`` of ``ranked_runs``; only these are sorted and ranked."""
    if n < 1:
        raise RunQueryError("N must be at least 1")
    order = [F.desc("value"), F.asc("run_id")]
    return scored.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def best_runs(runs: DataFrame, latest: DataFrame, metric: str) -> DataFrame:
    """Per experiment, the finished run with the highest value (ties: smallest run_id)."""
    vals = metric_values(runs.where(F.col("status") == FINISHED), latest, metric) \
        .where(F.col("value").isNotNull())
    best = vals.groupBy("experiment_name").agg(
        F.min_by(F.struct("run_id", "run_name", "model_type", "value"),
                 F.struct(-F.col("value"), F.col("run_id"))).alias("_b"),
        F.count(F.lit(1)).cast("bigint").alias("ranked_runs"))
    return best.select("experiment_name", "_b.run_id", "_b.run_name", "_b.model_type", "_b.value",
                       "ranked_runs")


def metric_maps(latest: DataFrame, drop_nan: bool = True) -> DataFrame:
    """(run_id, metrics): a map from each metric key to its latest value."""
    rows = latest.where(~F.isnan("value")) if drop_nan else latest
    return rows.groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("metrics"))


def by_model_type(scored: DataFrame) -> DataFrame:
    """Per family (NULL as Unknown): mean_value, max_value, run_count and position by max_value."""
    fam = F.coalesce(F.col("model_type"), F.lit("Unknown"))
    g = scored.groupBy(fam.alias("model_type")).agg(
        F.avg("value").alias("mean_value"), F.max("value").alias("max_value"),
        F.count(F.lit(1)).cast("bigint").alias("run_count"))
    # One row per family: a small table, so one window over it is cheap.
    w = Window.orderBy(F.desc("max_value"), F.asc("model_type"))
    return g.withColumn("position", F.row_number().over(w).cast("int"))


def by_config(runs: DataFrame, latest: DataFrame, metric: str) -> DataFrame:
    vals = metric_values(runs, latest, metric)
    fin = F.col("status") == FINISHED
    valued = fin & F.col("value").isNotNull()
    return vals.groupBy("experiment_name", "config_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count_if(fin).cast("bigint").alias("finished"),
        F.count_if(valued).cast("bigint").alias("valued"),
        F.avg(F.when(valued, F.col("value"))).alias("mean_value"),
        F.max(F.when(valued, F.col("value"))).alias("max_value"))


def threshold_failures(runs: DataFrame, latest: DataFrame, configs: DataFrame) -> DataFrame:
    """(run_id, metric, value, floor): finished runs' rounded metrics strictly below their floor."""
    floors = configs.select("config_name", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f).cast("double").alias("floor"))
        for m, f in FLOOR_METRICS.items()]))).where(F.col("floor").isNotNull())
    fin = runs.where(F.col("status") == FINISHED).select("run_id", "config_name")
    vals = latest.where(F.col("key").isin(list(FLOOR_METRICS)) & ~F.isnan("value")).select(
        "run_id", F.col("key").alias("metric"), round_half_up(F.col("value"), 4).alias("value"))
    j = fin.join(vals, "run_id").join(floors, ["config_name", "metric"])
    return j.where(F.col("value") < F.col("floor")).select("run_id", "metric", "value", "floor")


def missed_floors(params: DataFrame, latest: DataFrame) -> DataFrame:
    """(run_id, missed): the metrics of each run that are strictly below the floor logged among its parameters.

    Metrics without a floor, or that the run lacks, are not missed; runs that miss nothing are not returned.
    """
    floors = params.where(F.col("key").isin([f"metrics.{m}" for m in FLOOR_METRICS])).select(
        "run_id", F.substring_index("key", ".", -1).alias("key"), F.col("value").try_cast("double").alias("floor"))
    values = latest.select("run_id", "key", round_half_up(F.col("value"), 4).alias("value"))
    low = values.join(floors, ["run_id", "key"]).where(~F.isnan("value") & (F.col("value") < F.col("floor")))
    return low.groupBy("run_id").agg(F.sort_array(F.collect_list("key")).alias("missed"))


def quality_gate(runs: DataFrame, failures: DataFrame) -> DataFrame:
    fin = runs.where(F.col("status") == FINISHED).select("run_id", "experiment_name")
    counts = failures.groupBy("run_id").agg(F.count(F.lit(1)).alias("_f"))
    j = fin.join(counts, "run_id", "left")
    f = F.coalesce(F.col("_f"), F.lit(0)).cast("bigint")
    return j.select("run_id", "experiment_name", f.alias("failures"), (f == 0).alias("passed"))


def run_table(runs: DataFrame, params: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per run with its parameters and latest metric values as maps."""
    p = params.groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("params"))
    m = metric_maps(latest, drop_nan=False)
    j = runs.join(p, "run_id", "left").join(m, "run_id", "left")
    return j.select("run_id", "experiment_name", "run_name", "model_type", "status", "data_version",
                    F.coalesce("params", F.create_map().cast("map<string,string>")).alias("params"),
                    F.coalesce("metrics", F.create_map().cast("map<string,double>")).alias("metrics"))


def _json_list(c) -> F.Column:
    item = F.transform(c, lambda x: F.regexp_extract(F.to_json(F.array(x)), r"^\[(.*)\]$", 1))
    return F.concat(F.lit("["), F.array_join(item, ", "), F.lit("]"))


def flatten_params(df: DataFrame, key: str, skip: list[str], rename: dict) -> DataFrame:
    """(key, name, value text) per row and column: the tracker's parameter form.

    NULL becomes ``None``, lists become JSON text with ", " between items,
    whole numbers print as digits and doubles in shortest round-trip form.
    """
    entries = []
    for f in df.schema.fields:
        if f.name in skip or f.name == key:
            continue
        c = F.col(f"`{f.name}`")
        t = f.dataType.simpleString()
        if t.startswith("array"):
            text = _json_list(c)
        elif t in ("double", "float"):
            text = double_text(c.cast("double"))
        else:
            text = c.cast("string")
        entries.append(F.struct(F.lit(rename.get(f.name, f.name)).alias("key"),
                                F.coalesce(text, F.lit("None")).alias("value")))
    return df.select(F.col(key), F.inline(F.array(*entries)))
