"""From training to run analysis: suites log runs that the run queries rank, whole runs only."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabwise.functions.ordered import ranked
from tabwise.operators import runs as run_ops
from tabwise.plans import training
from tabwise.sources.tables import read_table

TWO = ["lr_baseline", "lr_weaker_regularization"]


def test_early_stop_logs_the_first_failure_and_starts_nothing_more(spark, sf0001, scratch):
    configs = training._configs(spark, sf0001)
    # Floors above 1, which every run misses.
    table = read_table(spark, sf0001, "model_configs").withColumn("accuracy_floor", F.lit(2.0))
    assert "accuracy" in training.failures({"accuracy": 1.0}, {**configs[TWO[0]], "accuracy_floor": 2.0})
    tables = f"{scratch}/tables"
    table.write.parquet(f"{tables}/model_configs.parquet")
    for name in ("employee_records", "column_specs"):
        read_table(spark, sf0001, name).write.parquet(f"{tables}/{name}.parquet")
    with pytest.raises(training.GateFailed, match="missed floors"):
        training.train_suite(spark, tables, experiment="strict", stop_early=True, parallelism=1, store=f"{scratch}/store",
                             configs=["lr_baseline", *[c for c in sorted(configs) if c != "lr_baseline"]])
    logged = read_table(spark, f"{scratch}/store", "runs").collect()
    assert [r["config_name"] for r in logged] == ["lr_baseline"]
    assert not spark.sparkContext.statusTracker().getActiveJobsIds()


def test_rows_that_tie_are_ranked_over_several_tasks(spark):
    rows = spark.range(20_000).select(F.lit(0.5).alias("value"), F.md5(F.col("id").cast("string")).alias("run_id"))
    found = ranked(rows.repartition(6), [F.desc("value"), F.asc("run_id")], "rank")
    got = [(r["rank"], r["run_id"]) for r in found.collect()]
    assert sorted(got) == list(enumerate(sorted(r["run_id"] for r in rows.collect()), 1))
    assert ranked(rows.limit(0), [F.desc("value")], "rank").count() == 0


def test_top_runs_sorts_only_the_first(spark):
    rows = spark.createDataFrame([(f"{i:03d}", float(i % 3)) for i in range(90)], "run_id string, value double")
    top = run_ops.top_runs(rows, 4)
    assert [(r["rank"], r["run_id"]) for r in top.orderBy("rank").collect()] == [(1, "002"), (2, "005"), (3, "008"), (4, "011")]
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().toString()
    with pytest.raises(run_ops.RunQueryError):
        run_ops.top_runs(rows, 0)
