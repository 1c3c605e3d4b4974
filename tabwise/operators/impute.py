"""Missing values: fills learnt from a table, applied as literals.

Fill values are one number or word per column, so they are collected to the
driver (their size is bounded by the number of columns) and applied as
``coalesce`` literals. The applying plan is then a plain projection over the
scan, with no join back to the statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.functions.columns import clean, clean_double, col_type, is_missing, is_numeric_type
from tabwise.operators.profile import (column_moments, fill_literal, medians_from_counts,
                                       modes_from_counts, numeric_columns, value_counts)

STRATEGIES = ("median", "mean", "mean_median", "drop")


def _check_columns(df: DataFrame, columns) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")


def _check_numeric(df: DataFrame, columns) -> None:
    bad = [c for c in columns if not is_numeric_type(col_type(df, c))]
    if bad:
        raise ValueError(f"columns are not numeric: {bad}")


def median_fills(df: DataFrame, columns: list[str]) -> dict:
    """Exact median of each numeric column's non-null values; None for an empty column."""
    if not columns:
        return {}
    counts = value_counts(df, columns)
    med = medians_from_counts(counts).collect()
    found = {r["column_name"]: r["q0"] for r in med}
    return {c: found.get(c) for c in columns}


def mean_fills(df: DataFrame, columns: list[str]) -> dict:
    if not columns:
        return {}
    return {r["column_name"]: r["mean"] for r in column_moments(df, columns).collect()}


def mode_fills(df: DataFrame, columns: list[str]) -> dict:
    """Most frequent non-null value of each column, ties to the smallest in the column's type."""
    if not columns:
        return {}
    modes = {r["column_name"]: r for r in modes_from_counts(value_counts(df, columns)).collect()}
    out = {}
    for c in columns:
        r = modes.get(c)
        if r is None:
            out[c] = None
        elif is_numeric_type(col_type(df, c)):
            out[c] = r["mode_num"]
        else:
            out[c] = r["mode_txt"]
    return out


OUTLIER_RULES = ("iqr", "zscore")


def adaptive_fills(df: DataFrame, columns: list[str], factor: float = 1.5, rule: str = "iqr") -> dict:
    """Median where the column has an outlier, else the mean.

    An outlier lies strictly outside the fences: ``factor`` interquartile
    ranges beyond the quartiles, or ``factor`` sample deviations from the mean.
    """
    if rule not in OUTLIER_RULES:
        raise ValueError(f"unknown outlier rule {rule!r}; use one of {OUTLIER_RULES}")
    if not columns:
        return {}
    counts = value_counts(df, columns)
    qs = {r["column_name"]: r for r in
          medians_from_counts(counts, probs=(0.25, 0.5, 0.75)).collect()}
    moments = {r["column_name"]: r for r in column_moments(df, columns).collect()}
    out = {}
    for c in columns:
        q, m = qs.get(c), moments[c]
        if q is None or m["n"] == 0:
            out[c] = None
            continue
        if rule == "iqr":
            iqr = q["q2"] - q["q0"]
            lo, hi = q["q0"] - factor * iqr, q["q2"] + factor * iqr
        else:
            reach = factor * m["stddev"] if m["stddev"] else float("inf")
            lo, hi = m["mean"] - reach, m["mean"] + reach
        outliers = m["min_value"] < lo or m["max_value"] > hi
        out[c] = q["q1"] if outliers else m["mean"]
    return out


def apply_fills(df: DataFrame, fills: dict, keep: list[str] | None = None,
                numeric_as_double: bool = True) -> DataFrame:
    """Replaces NULL and NaN in each filled column; other columns are kept as they are.

    With ``keep`` the output has only those columns followed by the filled ones.
    """
    filled = {}
    for c, v in fills.items():
        expr = fill_literal(df, c, v)
        if is_numeric_type(col_type(df, c)) and not numeric_as_double:
            expr = expr.cast(col_type(df, c))
        filled[c] = expr.alias(c)
    if keep is not None:
        return df.select(*[F.col(f"`{k}`") for k in keep], *filled.values())
    return df.select(*[filled.get(c, F.col(f"`{c}`")) for c in df.columns])


def impute_numeric(df: DataFrame, columns: list[str], strategy: str = "median",
                   keep: list[str] | None = None, factor: float = 1.5, rule: str = "iqr") -> DataFrame:
    """Fills numeric columns by strategy: median, mean, mean_median (adaptive) or drop."""
    _check_columns(df, columns)
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; use one of {STRATEGIES}")
    _check_numeric(df, columns)
    if strategy == "drop":
        return drop_missing(df, columns)
    fills = {"median": median_fills, "mean": mean_fills,
             "mean_median": lambda d, c: adaptive_fills(d, c, factor, rule)}[strategy](df, columns)
    return apply_fills(df, fills, keep)


def impute_median(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    return impute_numeric(df, columns, "median", keep)


def impute_mean(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    return impute_numeric(df, columns, "mean", keep)


def impute_adaptive(df: DataFrame, columns: list[str], keep: list[str] | None = None,
                    factor: float = 1.5, rule: str = "iqr") -> DataFrame:
    return impute_numeric(df, columns, "mean_median", keep, factor, rule)


def drop_missing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with no NULL or NaN in any listed column."""
    _check_columns(df, columns)
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~is_missing(df, c)
    return df.where(cond)


def impute_mode(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Fills each column with its most frequent value, keeping the column's type."""
    _check_columns(df, columns)
    fills = mode_fills(df, columns)
    return apply_fills(df, fills, keep, numeric_as_double=False)


def clean_fills(df: DataFrame, numeric: list[str], categorical: list[str]) -> dict:
    """Median fills for numeric columns and mode fills for categorical ones present in ``df``.

    Both come from one value-count table, so the input is read once.
    """
    numeric = [c for c in numeric if c in df.columns]
    categorical = [c for c in categorical if c in df.columns]
    if not numeric and not categorical:
        return {}
    counts = value_counts(df, numeric + categorical).cache()
    try:
        med = {}
        if numeric:
            part = counts.where(F.col("column_name").isin(numeric))
            med = {r["column_name"]: r["q0"] for r in medians_from_counts(part).collect()}
        modes = {}
        if categorical:
            part = counts.where(F.col("column_name").isin(categorical))
            modes = {r["column_name"]: r for r in modes_from_counts(part).collect()}
    finally:
        counts.unpersist()
    fills = {c: med.get(c) for c in numeric}
    for c in categorical:
        r = modes.get(c)
        fills[c] = None if r is None else (
            r["mode_num"] if is_numeric_type(col_type(df, c)) else r["mode_txt"])
    return fills


def clean_table(df: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Numeric columns filled with their exact median, categorical with their mode.

    Declared columns the table lacks are skipped; other columns are untouched.
    Numeric columns come out as doubles, categorical ones in their own type.
    """
    fills = clean_fills(df, numeric, categorical)
    cols = []
    for c in df.columns:
        if c in fills:
            expr = fill_literal(df, c, fills[c])
            if c in categorical and is_numeric_type(col_type(df, c)):
                expr = expr.cast(col_type(df, c))
            cols.append(expr.alias(c))
        else:
            cols.append(F.col(f"`{c}`"))
    return df.select(*cols)


def prepare_monitoring(df: DataFrame, features: list[str], retype: bool = False) -> DataFrame:
    """Projects to ``features`` and fills by the column's type, not its declared role.

    Numeric columns (int or double) take the exact median and come out as
    doubles; other columns take their most frequent value; a column with no
    value at all becomes the text ``Unknown``. A numeric column can only do so
    with ``retype``, which makes it a text column; otherwise it stays NULL.
    """
    _check_columns(df, features)
    nums = numeric_columns(df, features)
    others = [c for c in features if c not in nums]
    fills = {}
    if features:
        counts = value_counts(df, features).cache()
        try:
            med = {r["column_name"]: r["q0"] for r in medians_from_counts(counts).collect()}
            modes = {}
            if others:
                text = counts.where(F.col("column_name").isin(others))
                modes = {r["column_name"]: r["mode_txt"] for r in modes_from_counts(text).collect()}
        finally:
            counts.unpersist()
        fills = {c: med.get(c) for c in nums} | {c: modes.get(c) for c in others}
    cols = []
    for c in features:
        v = fills[c]
        if c in nums and v is None and retype:
            cols.append(F.lit("Unknown").alias(c))
        elif c in nums:
            x = clean_double(df, c)
            cols.append((F.coalesce(x, F.lit(float(v))) if v is not None else x).alias(c))
        else:
            word = v if v is not None else "Unknown"
            cols.append(F.coalesce(clean(df, c).cast("string"), F.lit(word)).alias(c))
    return df.select(*cols)
