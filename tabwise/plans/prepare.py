"""Preparation jobs on the HR extract: fills, scaling, encoding, outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwise.operators import encode, impute, outliers
from tabwise.sources.tables import hr_table, load_spec

KEYS = ["record_id", "extracted_at"]
DEFAULT_BANDS = ([18, 30, 40, 50, 61], ["under_30", "30s", "40s", "50_plus"])


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns with NULL and NaN filled by the column's exact median."""
    spec = load_spec(spark, tables_dir)
    return impute.impute_median(hr_table(spark, tables_dir), list(spec.numeric), keep=KEYS)


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns with NULL and NaN filled by the column's mean."""
    spec = load_spec(spark, tables_dir)
    return impute.impute_mean(hr_table(spark, tables_dir), list(spec.numeric), keep=KEYS)


def impute_adaptive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns filled by the median where they have IQR outliers, else by the mean."""
    spec = load_spec(spark, tables_dir)
    return impute.impute_adaptive(hr_table(spark, tables_dir), list(spec.numeric), keep=KEYS)


def impute_adaptive_zscore(spark: SparkSession, tables_dir: str, threshold: float = 1.5) -> DataFrame:
    """Numeric columns filled by the median where a value lies beyond ``threshold`` deviations, else by the mean."""
    spec = load_spec(spark, tables_dir)
    return impute.impute_adaptive(hr_table(spark, tables_dir), list(spec.numeric), keep=KEYS, factor=threshold, rule="zscore")


def drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with no missing value in any numeric column."""
    spec = load_spec(spark, tables_dir)
    return impute.drop_missing(hr_table(spark, tables_dir), list(spec.numeric))


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorical columns with NULL filled by the most frequent value."""
    spec = load_spec(spark, tables_dir)
    return impute.impute_mode(hr_table(spark, tables_dir), list(spec.categorical), keep=KEYS)


def clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median fills for numeric and mode fills for categorical columns, others untouched."""
    spec = load_spec(spark, tables_dir)
    return impute.clean_table(hr_table(spark, tables_dir), list(spec.numeric), list(spec.categorical))


def prepare_monitoring(spark: SparkSession, tables_dir: str, batch: str = "2026-07") -> DataFrame:
    """One batch projected to its features and filled by column type."""
    spec = load_spec(spark, tables_dir)
    return impute.prepare_monitoring(hr_table(spark, tables_dir, batch), spec.features)


def scale_minmax(spark: SparkSession, tables_dir: str, column: str = "monthly_income") -> DataFrame:
    """A numeric column rescaled to [0, 1] by its minimum and maximum."""
    return encode.scale_minmax(hr_table(spark, tables_dir), column, keep=KEYS)


def scale_zscore(spark: SparkSession, tables_dir: str, column: str = "age") -> DataFrame:
    """A numeric column standardised by its mean and sample deviation."""
    return encode.scale_zscore(hr_table(spark, tables_dir), column, keep=KEYS)


def encode_binary(spark: SparkSession, tables_dir: str, column: str = "over_time",
                  positive: str = "Yes") -> DataFrame:
    """A two-valued text column as 1 for the positive value and 0 otherwise."""
    return encode.encode_binary(hr_table(spark, tables_dir), column, positive, keep=KEYS)


def bin_column(spark: SparkSession, tables_dir: str, column: str = "age",
               edges: list[float] | None = None, labels: list[str] | None = None) -> DataFrame:
    """An ordered band label for a numeric column over half-open intervals."""
    edges = edges or DEFAULT_BANDS[0]
    labels = labels or DEFAULT_BANDS[1]
    return encode.bin_column(hr_table(spark, tables_dir), column, edges, labels, keep=KEYS)


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorical columns as a map of 0/1 indicators, first sorted level dropped."""
    spec = load_spec(spark, tables_dir)
    return encode.one_hot(hr_table(spark, tables_dir), list(spec.categorical), keep=KEYS)


def filter_outliers_iqr(spark: SparkSession, tables_dir: str, column: str = "monthly_income",
                        factor: float = 1.5) -> DataFrame:
    """Rows whose value lies within the interquartile fences."""
    return outliers.filter_outliers_iqr(hr_table(spark, tables_dir), column, factor)


def filter_outliers_zscore(spark: SparkSession, tables_dir: str, column: str = "monthly_income",
                           threshold: float = 1.5) -> DataFrame:
    """Rows whose value lies within t sample deviations of the mean."""
    return outliers.filter_outliers_zscore(hr_table(spark, tables_dir), column, threshold)


def has_outliers_iqr(spark: SparkSession, tables_dir: str, factor: float = 1.5) -> DataFrame:
    """Per numeric column: its IQR fences and whether a value lies outside them."""
    spec = load_spec(spark, tables_dir)
    return outliers.iqr_fences(hr_table(spark, tables_dir), list(spec.numeric), factor)


def has_outliers_zscore(spark: SparkSession, tables_dir: str, threshold: float = 1.5) -> DataFrame:
    """Per numeric column: mean, deviation and whether a value lies beyond t deviations."""
    spec = load_spec(spark, tables_dir)
    return outliers.zscore_flags(hr_table(spark, tables_dir), list(spec.numeric), threshold)
