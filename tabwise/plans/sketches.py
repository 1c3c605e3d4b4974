"""Jobs built on one-pass sketches: quantiles, approximate fills, distinct counts, KS estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwise.operators import sketches
from tabwise.plans.drift import CURRENT_BATCH, REFERENCE_BATCH
from tabwise.sources.tables import hr_table, load_spec

PROFILE_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
KEYS = ["record_id", "extracted_at"]


def approx_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentiles of every numeric column with rank error at most n / 10000."""
    spec = load_spec(spark, tables_dir)
    return sketches.approx_quantiles(hr_table(spark, tables_dir), list(spec.numeric),
                                     PROFILE_PROBABILITIES)


def impute_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric gaps filled with an approximate median, in one pass over the table."""
    spec = load_spec(spark, tables_dir)
    return sketches.impute_median_approx(hr_table(spark, tables_dir), list(spec.numeric), keep=KEYS)


def approx_distinct_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts and distinct-value estimates of every column."""
    return sketches.approx_distinct_levels(hr_table(spark, tables_dir))


def approx_drift_ks(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_BATCH,
                    current: str = CURRENT_BATCH) -> DataFrame:
    """Kolmogorov-Smirnov statistics estimated from quantile summaries of two batches."""
    spec = load_spec(spark, tables_dir)
    return sketches.approx_ks(hr_table(spark, tables_dir, reference),
                              hr_table(spark, tables_dir, current), list(spec.numeric))
