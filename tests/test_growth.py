"""Inputs that once met a limit: many levels, long fields, late rows, odd texts and empty columns."""

from __future__ import annotations

import pytest
from tabwise.operators import impute, quality
from tabwise.plans import ingest, monitoring


def test_late_rows_of_a_merged_batch_arrive(spark, scratch):
    schema = "batch_id string, extracted_at timestamp_ntz, record_id long, employee_number long, age double"
    row = "SELECT '{}' batch_id, timestamp_ntz'{}' extracted_at, {}L record_id, 7L employee_number, {}D age"
    tables, state = f"{scratch}/tables", f"{scratch}/state"
    write = lambda *a: spark.sql(row.format(*a)).to(spark.createDataFrame([], schema).schema).write.mode("append").parquet(f"{tables}/employee_records.parquet")
    age = lambda: [r["age"] for r in ingest.upsert_employee_current(spark, tables, state).collect()]
    write("2026-01", "2026-02-01 00:00:00", 1, 40)
    assert age() == [40.0]
    write("2026-01", "2026-03-01 00:00:00", 2, 41)
    assert age() == [41.0]
    versions = ingest.committed_versions(spark, state)
    assert age() == [41.0] and ingest.committed_versions(spark, state) == versions


def test_value_set_of_an_integer_column(spark):
    rows = spark.createDataFrame([(1,), (2,), (4,)], "level int")
    found = {(r["value"], r["status"]) for r in quality.check_domain(rows, {"level": ["1", "2", "3"]}).collect()}
    assert found == {("4", "unexpected"), ("3", "absent")}


def test_adaptive_fill_by_deviations(spark):
    rows = spark.createDataFrame([(10.0,), (10.0,), (10.0,), (None,), (100.0,)], "x double")
    fill = lambda t: impute.adaptive_fills(rows, ["x"], t, "zscore")["x"]
    assert fill(10.0) == 32.5 and fill(1.0) == 10.0


def test_perfect_scores_are_calibrated(spark):
    rows = spark.createDataFrame([("m", 0.0, 0), ("m", 1.0, 1), ("n", 0.3, 0), ("n", float("nan"), 1), ("n", None, 1)], "run_id string, score double, label int")
    found = {(r["run_id"], r["band"]): r for r in monitoring.calibration(rows).collect()}
    assert set(found) == {("m", 1), ("m", 10), ("n", 4)}
    assert found["m", 1]["brier_score"] == found["m", 10]["calibration_error"] == 0.0


def test_repeated_rows_are_dropped_once_dealt_out(spark):
    rows = spark.createDataFrame([(1, 0.0), (1, -0.0), (None, float("nan")), (None, float("nan")), (None, None), (2, None)], "a int, `b.c` double")
    found = quality.dedupe(rows.repartition(3))
    assert sorted(str(tuple(r)) for r in found.collect()) in [sorted([f"(1, {z})", "(None, nan)", "(None, None)", "(2, None)"]) for z in ("0.0", "-0.0")]
    # Plans are written from the result down to the input: no aggregate comes before the exchange.
    plan = quality.dedupe(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]
