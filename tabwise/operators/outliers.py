"""Outlier tests and filters by the interquartile and z-score rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.functions.columns import clean_double, col_type, is_numeric_type
from tabwise.operators.profile import column_moments, medians_from_counts, value_counts

METHODS = ("iqr", "zscore")


def _require(df: DataFrame, columns: list[str], method: str = "iqr") -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    bad = [c for c in columns if not is_numeric_type(col_type(df, c))]
    if bad:
        raise ValueError(f"columns are not numeric: {bad}")
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}; use one of {METHODS}")


def quartiles(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, n, q1, q3): exact, linearly interpolated quartiles."""
    q = medians_from_counts(value_counts(df, columns), probs=(0.25, 0.75))
    return q.select("column_name", "n", F.col("q0").alias("q1"), F.col("q1").alias("q3"))


def iqr_fences(df: DataFrame, columns: list[str], factor: float = 1.5) -> DataFrame:
    """(column_name, lower_fence, upper_fence, has_outliers) for every column.

    has_outliers is true when some value lies strictly outside the fences; a
    column with no values has NULL fences and no outliers.
    """
    _require(df, columns)
    t = F.lit(float(factor))
    q = quartiles(df, columns)
    m = column_moments(df, columns).select("column_name", "min_value", "max_value")
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                            "column_name string, _pos int")
    j = names.join(m, "column_name", "left").join(q, "column_name", "left")
    lo = F.col("q1") - t * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + t * (F.col("q3") - F.col("q1"))
    has = F.coalesce((F.col("min_value") < lo) | (F.col("max_value") > hi), F.lit(False))
    return j.orderBy("_pos").select("column_name", lo.alias("lower_fence"),
                                    hi.alias("upper_fence"), has.alias("has_outliers"))


def zscore_flags(df: DataFrame, columns: list[str], threshold: float = 1.5) -> DataFrame:
    """(column_name, mean, stddev, has_outliers): some |x - mean| > t * stddev.

    False when the deviation is zero or undefined.
    """
    _require(df, columns)
    t = F.lit(float(threshold))
    m = column_moments(df, columns)
    spread = F.greatest(F.col("max_value") - F.col("mean"), F.col("mean") - F.col("min_value"))
    constant = F.col("min_value") == F.col("max_value")
    has = F.when(constant | F.col("stddev").isNull() | (F.col("stddev") == 0), F.lit(False)) \
           .otherwise(spread > t * F.col("stddev"))
    return m.select("column_name", "mean", "stddev", F.coalesce(has, F.lit(False)).alias("has_outliers"))


def filter_outliers_iqr(df: DataFrame, column: str, factor: float = 1.5) -> DataFrame:
    """Rows with q1 - t IQR <= x <= q3 + t IQR; NULL and NaN rows are dropped."""
    _require(df, [column])
    q = quartiles(df, [column]).first()
    x = clean_double(df, column)
    if q is None or q["q1"] is None:
        return df.where(F.lit(False))
    iqr = q["q3"] - q["q1"]
    return df.where(x.between(F.lit(q["q1"] - factor * iqr), F.lit(q["q3"] + factor * iqr)))


def filter_outliers_zscore(df: DataFrame, column: str, threshold: float = 1.5) -> DataFrame:
    """Rows with |x - mean| <= t s; a constant column keeps all its values, one value keeps none."""
    _require(df, [column], "zscore")
    m = column_moments(df, [column]).first()
    x = clean_double(df, column)
    if m["n"] < 2:
        return df.where(F.lit(False))
    if m["min_value"] == m["max_value"]:
        return df.where(x.isNotNull())
    return df.where(F.abs(x - F.lit(m["mean"])) <= F.lit(threshold * m["stddev"]))
