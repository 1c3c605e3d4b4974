"""Drift jobs against their reference SQL at sf0.01 and on odd rows."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same, duck, rows_of
from tabwise.plans import drift, drift_sql

CASES = [
    (drift.drift_ks, drift_sql.KS_TEST_SQL),
    (drift.drift_chi_square, drift_sql.CHI_SQUARE_TEST_SQL),
    (drift.drift_proportion_z, drift_sql.PROPORTION_Z_TEST_SQL),
    (drift.drift_wasserstein, drift_sql.WASSERSTEIN_DISTANCE_SQL),
    (drift.drift_jensen_shannon, drift_sql.JENSEN_SHANNON_DISTANCE_SQL),
    (drift.drift_psi, drift_sql.STABILITY_INDEX_SQL),
    (drift.column_drift, drift_sql.COLUMN_DRIFT_SQL),
    (drift.drift_by_batch, drift_sql.BATCH_DRIFT_SQL),
    (drift.monitor_drift, drift_sql.MONITOR_DRIFT_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(rows_of(job, spark, sf001), duck(sf001), sql, digits=7)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(rows_of(job, spark, odd), duck(odd), sql, digits=7)
