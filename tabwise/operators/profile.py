"""Column statistics computed for many columns at once.

Two building blocks serve every operator that learns something from a
column:

* ``column_moments``: one wide aggregate (a single pass with map-side partial
  aggregation) giving count, nulls, mean, deviation, minimum and maximum of
  every column.
* ``value_counts``: one long table of (column, value, count) built by
  unpivoting all columns into one ``groupBy``. Modes, exact medians and
  quantiles, distinct counts, one-hot levels and drift counts all read it,
  so the number of jobs does not grow with the number of columns.

Numeric values travel in ``num`` (double, NaN removed) and text in ``txt``;
exactly one of them is set on a row, so ordering by (num, txt) sorts each
column in its own type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwise.functions.columns import (clean, clean_double, col_type, double_text,
                                       is_floating_type, is_missing, is_numeric_type)
from tabwise.functions.ordered import mode_from_counts, quantiles_from_counts


def numeric_columns(df: DataFrame, names) -> list[str]:
    return [n for n in names if is_numeric_type(col_type(df, n))]


def _long_value(df: DataFrame, name: str) -> Column:
    dtype = col_type(df, name)
    if is_numeric_type(dtype):
        num, txt = clean_double(df, name), F.lit(None).cast("string")
    else:
        num, txt = F.lit(None).cast("double"), F.col(f"`{name}`").cast("string")
    return F.struct(F.lit(name).alias("column_name"), num.alias("num"), txt.alias("txt"))


def unpivot_values(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per input row and column: (keep..., column_name, num, txt), nulls kept."""
    keep = keep or []
    longs = F.inline(F.array(*[_long_value(df, c) for c in columns]))
    return df.select(*[F.col(f"`{k}`") for k in keep], longs)


def value_counts(df: DataFrame, columns: list[str], by: list[str] | None = None) -> DataFrame:
    """(by..., column_name, num, txt, cnt) over the non-null values of each column."""
    by = by or []
    long = unpivot_values(df, columns, by)
    long = long.where(F.col("num").isNotNull() | F.col("txt").isNotNull())
    return long.groupBy(*[F.col(f"`{b}`") for b in by], "column_name", "num", "txt") \
               .agg(F.count(F.lit(1)).alias("cnt"))


def column_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: n (non-null), nulls, and for numeric columns mean, stddev, min, max.

    NaN counts as null. ``stddev`` is the sample deviation, NULL below two values.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    numeric = set(numeric_columns(df, columns))
    for i, c in enumerate(columns):
        aggs.append(F.count_if(is_missing(df, c)).alias(f"_nulls{i}"))
        if c in numeric:
            x = clean_double(df, c)
            aggs += [F.avg(x).alias(f"_mean{i}"), F.stddev_samp(x).alias(f"_sd{i}"),
                     F.min(x).alias(f"_min{i}"), F.max(x).alias(f"_max{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(columns):
        if c in numeric:
            stats = [F.col(f"_mean{i}"), F.col(f"_sd{i}"), F.col(f"_min{i}"), F.col(f"_max{i}")]
        else:
            stats = [F.lit(None).cast("double")] * 4
        rows.append(F.struct(
            F.lit(c).alias("column_name"),
            (F.col("_rows") - F.col(f"_nulls{i}")).alias("n"),
            F.col(f"_nulls{i}").alias("nulls"),
            stats[0].alias("mean"), stats[1].alias("stddev"),
            stats[2].alias("min_value"), stats[3].alias("max_value")))
    return wide.select(F.inline(F.array(*rows)))


def medians_from_counts(counts: DataFrame, by: list[str] | None = None,
                        probs: tuple[float, ...] = (0.5,)) -> DataFrame:
    """Exact interpolated quantiles of the numeric values in a ``value_counts`` table.

    Returns (by..., column_name, n, q0, q1, ...).
    """
    by = list(by or []) + ["column_name"]
    nums = counts.where(F.col("num").isNotNull()).select(*by, "num", "cnt")
    return quantiles_from_counts(nums, by, "num", "cnt", list(probs))


def modes_from_counts(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """(by..., column_name, mode_num, mode_txt): the most frequent value, ties to the smallest."""
    by = list(by or []) + ["column_name"]
    keyed = counts.withColumn("_v", F.struct("num", "txt"))
    m = mode_from_counts(keyed, by, "_v", "cnt")
    return m.select(*by, F.col("mode.num").alias("mode_num"), F.col("mode.txt").alias("mode_txt"))


def fill_literal(df: DataFrame, name: str, value) -> Column:
    """The column with NULL (and NaN) replaced by ``value``, keeping the column's type.

    Numeric columns are filled as doubles, so a fractional fill in an integer
    column is not truncated; callers that need the integer type cast back.
    """
    dtype = col_type(df, name)
    c = clean(df, name)
    if value is None:
        return c.cast("double") if is_numeric_type(dtype) else c
    if is_numeric_type(dtype):
        return F.coalesce(c.cast("double"), F.lit(float(value)))
    return F.coalesce(c, F.lit(value))


def mode_text(counts_modes: DataFrame, df: DataFrame) -> Column:
    """The mode as text: strings as stored, integers as digits, doubles in round-trip form."""
    floats = [f.name for f in df.schema.fields if is_floating_type(f.dataType)]
    ints = [f.name for f in df.schema.fields
            if is_numeric_type(f.dataType) and not is_floating_type(f.dataType)]
    name = F.col("column_name")
    return (F.when(name.isin(floats) if floats else F.lit(False), double_text(F.col("mode_num")))
             .when(name.isin(ints) if ints else F.lit(False),
                   F.col("mode_num").cast("bigint").cast("string"))
             .otherwise(F.col("mode_txt")))
