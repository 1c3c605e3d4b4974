"""Jobs that explain models and drift: their figures add up and agree with other jobs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from tabwise.plans import drift
from tabwise.plans.sampling import labelled
from tabwise.sources.tables import hr_table


def test_report_counts_add_up_to_the_batches(spark, sf001):
    counts = drift.monitor_drift_report_counts(spark, sf001).cache()
    totals = counts.groupBy("column_name", "side").agg(F.sum("row_count").alias("n")).collect()
    sizes = {"reference": hr_table(spark, sf001, "2026-05").count(), "current": hr_table(spark, sf001, "2026-07").count()}
    assert len(totals) == 66 and all(r["n"] == sizes[r["side"]] for r in totals)
    kinds = {(r["column_name"], r["kind"]) for r in drift.monitor_drift(spark, sf001, strict=False).collect()}
    assert {(r[0], r[1]) for r in counts.select("column_name", "kind").distinct().collect()} == kinds
