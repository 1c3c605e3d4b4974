"""Strict gates raise after writing; drift onset agrees with the per-batch drift table."""

from __future__ import annotations

import pytest

from tabwise.plans import drift, experiments


def test_quality_gate_strict_raises_when_a_run_fails(spark, sf001):
    gate = experiments.quality_gate(spark, sf001, strict=False).collect()
    if any(not r["passed"] for r in gate):
        with pytest.raises(experiments.GateFailed):
            experiments.quality_gate(spark, sf001)


def test_monitor_strict_passes_or_raises_by_share(spark, sf001):
    rows = drift.monitor_drift(spark, sf001, strict=False).collect()
    share = rows[0]["drift_share"]
    if share > 0.15:
        with pytest.raises(drift.DriftGateFailed):
            drift.monitor_drift(spark, sf001)
    else:
        assert drift.monitor_drift(spark, sf001).count() == 33


def test_drift_onset_matches_per_batch_table(spark, sf001):
    per_batch = drift.drift_by_batch(spark, sf001).collect()
    onset = {r["column_name"]: r for r in drift.drift_onset(spark, sf001).collect()}
    assert len(onset) == 33
    for c, r in onset.items():
        hits = sorted(x["batch_id"] for x in per_batch if x["column_name"] == c and x["drifted"])
        assert r["drifted_batches"] == len(hits)
        assert r["first_drifted_batch"] == (hits[0] if hits else None)
        assert r["last_drifted_batch"] == (hits[-1] if hits else None)
