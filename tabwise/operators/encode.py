"""Scaling, binning and encoding of columns.

Statistics (minimum, maximum, mean, deviation, levels) are learnt in one
aggregate and applied as literals in a single projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwise.functions.columns import clean_double, col_type, is_floating_type, is_numeric_type
from tabwise.operators.profile import value_counts

SCALE_METHODS = ("min-max", "z-score")


def _require_numeric(df: DataFrame, column: str) -> None:
    if column not in df.columns:
        raise ValueError(f"column {column!r} not in the table")
    if not is_numeric_type(col_type(df, column)):
        raise ValueError(f"column {column!r} is not numeric")


def _replace(df: DataFrame, column: str, expr: Column, keep: list[str] | None) -> DataFrame:
    if keep is not None:
        return df.select(*[F.col(f"`{k}`") for k in keep], expr.alias(column))
    return df.select(*[expr.alias(c) if c == column else F.col(f"`{c}`") for c in df.columns])


def scale_stats(df: DataFrame, column: str) -> dict:
    x = clean_double(df, column)
    r = df.agg(F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi"),
               F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd")).first()
    return r.asDict()


def scale_minmax(df: DataFrame, column: str, keep: list[str] | None = None) -> DataFrame:
    """(x - min) / (max - min); a constant column becomes 0.0 on every row, NULLs included."""
    _require_numeric(df, column)
    s = scale_stats(df, column)
    x = clean_double(df, column)
    if s["n"] == 0:
        expr = x
    elif s["lo"] == s["hi"]:
        expr = F.lit(0.0)
    else:
        expr = (x - F.lit(s["lo"])) / F.lit(s["hi"] - s["lo"])
    return _replace(df, column, expr, keep)


def scale_zscore(df: DataFrame, column: str, keep: list[str] | None = None) -> DataFrame:
    """(x - mean) / s with the sample deviation s.

    A constant column (at least two values, all equal) becomes 0.0 on every
    row; with fewer than two values s is undefined and every row is NULL.
    """
    _require_numeric(df, column)
    s = scale_stats(df, column)
    x = clean_double(df, column)
    if s["n"] < 2:
        expr = F.lit(None).cast("double")
    elif s["lo"] == s["hi"]:
        expr = F.lit(0.0)
    else:
        expr = (x - F.lit(s["mean"])) / F.lit(s["sd"])
    return _replace(df, column, expr, keep)


def _folded(c: Column) -> Column:
    return F.lower(F.trim(c))


def encode_binary(df: DataFrame, column: str, positive: str,
                  keep: list[str] | None = None) -> DataFrame:
    """1 where the value equals ``positive`` (trimmed, any case), else 0; NULL gives 0.

    A column with more than two distinct values after trimming and case
    folding is refused.
    """
    if column not in df.columns:
        raise ValueError(f"column {column!r} not in the table")
    c = F.col(f"`{column}`").cast("string")
    seen = df.select(_folded(c).alias("v")).where(F.col("v").isNotNull()).distinct().limit(3)
    values = [r["v"] for r in seen.collect()]
    if len(values) > 2:
        raise ValueError(f"column {column!r} has more than two values: {sorted(values)}")
    expr = F.coalesce((_folded(c) == F.lit(positive.strip().lower())).cast("int"), F.lit(0))
    return _replace(df, column, expr, keep)


def bin_column(df: DataFrame, column: str, edges: list[float], labels: list[str],
               keep: list[str] | None = None) -> DataFrame:
    """Adds ``<column>_bin``: the label of the half-open interval [lo, hi) holding the value.

    A value below the first edge, on or above the last edge, NULL or NaN gets
    a NULL label.
    """
    _require_numeric(df, column)
    if len(edges) < 2 or any(b <= a for a, b in zip(edges, edges[1:])):
        raise ValueError("edges must increase strictly")
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per interval")
    if len(set(labels)) != len(labels):
        raise ValueError("labels must be unique")
    x = clean_double(df, column)
    expr = F.lit(None).cast("string")
    for lo, hi, label in reversed(list(zip(edges, edges[1:], labels))):
        expr = F.when((x >= F.lit(float(lo))) & (x < F.lit(float(hi))), F.lit(label)).otherwise(expr)
    out = expr.alias(f"{column}_bin")
    if keep is not None:
        return df.select(*[F.col(f"`{k}`") for k in keep], F.col(f"`{column}`"), out)
    return df.select("*", out)


def level_name(df: DataFrame, column: str, value) -> str:
    """Indicator name ``<column>_<level>``: ints as digits, doubles with a decimal point."""
    dtype = col_type(df, column)
    if is_floating_type(dtype):
        text = repr(float(value))
    elif is_numeric_type(dtype):
        text = str(int(value))
    else:
        text = str(value)
    return f"{column}_{text}"


def fit_levels(df: DataFrame, columns: list[str], counts: DataFrame | None = None) -> dict:
    """Sorted distinct non-null values of each column, in the column's own type.

    The levels name the indicators, so they are collected, whatever their number.
    """
    if not columns:
        return {}
    counts = counts if counts is not None else value_counts(df, columns)
    rows = counts.select("column_name", "num", "txt").collect()
    levels: dict = {c: [] for c in columns}
    for r in rows:
        if r["column_name"] in levels:
            levels[r["column_name"]].append(r["num"] if r["num"] is not None else r["txt"])
    out = {}
    for c in columns:
        vals = levels[c]
        if is_numeric_type(col_type(df, c)):
            vals = sorted(vals)
        else:
            vals = sorted(vals, key=lambda s: [ord(ch) for ch in s])
        out[c] = vals
    return out


def indicator_names(df: DataFrame, levels: dict,
                    refuse_case_collisions: bool = False) -> list[tuple[str, str, object]]:
    """(column, name, level) for every level but the first of each column.

    Names are exact map keys. ``refuse_case_collisions`` refuses names that
    differ only in case, which matters when indicators become columns of a
    case-insensitive schema (Spark's own default).
    """
    out = []
    for c, vals in levels.items():
        for v in vals[1:]:
            out.append((c, level_name(df, c, v), v))
    if not refuse_case_collisions:
        return out
    folded = {}
    for _, name, _ in out:
        key = name.casefold()
        if key in folded:
            raise ValueError(f"indicator names collide ignoring case: {folded[key]!r} and {name!r}")
        folded[key] = name
    return out


def indicator_columns(df: DataFrame, levels: dict, dtype: str = "int",
                      refuse_case_collisions: bool = False) -> list[tuple[str, Column]]:
    """(name, 0/1 column) per indicator; NULL and unseen values give 0."""
    cols = []
    for c, name, v in indicator_names(df, levels, refuse_case_collisions):
        src = F.col(f"`{c}`")
        if is_numeric_type(col_type(df, c)):
            hit = src.cast("double") == F.lit(float(v))
        else:
            hit = src == F.lit(v)
        cols.append((name, F.coalesce(hit.cast(dtype), F.lit(0).cast(dtype))))
    return cols


def keyed_map(entries: list[tuple[str, int, int, str | None, float | None]], numbers: list[Column],
              texts: list[Column], dtype: str) -> Column:
    """A map with the same keys on every row, its values computed per row.

    ``entries`` are (key, kind, index, text level, numeric level): kind 0 takes
    ``numbers[index]``, kind 1 is 1 when ``texts[index]`` equals the text level
    and kind 2 when ``numbers[index]`` equals the numeric level (else 0).

    The keys form one constant map folded at planning time; the values come
    from ``transform_values``, which reuses that key array instead of hashing
    every key of every row as building the map row by row would.
    """
    if not entries:
        return F.create_map().cast(f"map<string,{dtype}>")
    spec = F.create_map(*[e for key, kind, i, t, d in entries for e in (
        F.lit(key), F.struct(F.lit(kind).alias("k"), F.lit(i + 1).alias("i"),
                             F.lit(t).cast("string").alias("t"), F.lit(d).cast("double").alias("d")))])
    nums = F.array(*numbers) if numbers else F.array().cast("array<double>")
    txts = F.array(*texts) if texts else F.array().cast("array<string>")

    def value(_key, s):
        hit_text = F.element_at(txts, s["i"]) == s["t"]
        hit_num = F.element_at(nums, s["i"]) == s["d"]
        flag = F.when(s["k"] == 1, hit_text).otherwise(hit_num)
        return F.when(s["k"] == 0, F.element_at(nums, s["i"]).cast(dtype)) \
                .otherwise(F.coalesce(flag.cast(dtype), F.lit(0).cast(dtype)))

    return F.transform_values(spec, value)


def one_hot(df: DataFrame, columns: list[str], keep: list[str] | None = None,
            levels: dict | None = None, refuse_case_collisions: bool = False) -> DataFrame:
    """Replaces the columns with a map ``indicators`` of 0/1 values, first level dropped.

    Every row carries the same keys; a NULL gives 0 for all of its column's
    indicators, and a column with one level gives none.
    """
    levels = levels if levels is not None else fit_levels(df, columns)
    names = indicator_names(df, levels, refuse_case_collisions)
    text_cols = [c for c in levels if not is_numeric_type(col_type(df, c))]
    num_cols = [c for c in levels if is_numeric_type(col_type(df, c))]
    entries = []
    for c, name, v in names:
        if c in text_cols:
            entries.append((name, 1, text_cols.index(c), v, None))
        else:
            entries.append((name, 2, num_cols.index(c), None, float(v)))
    ind = keyed_map(entries, [F.col(f"`{c}`").cast("double") for c in num_cols],
                    [F.col(f"`{c}`").cast("string") for c in text_cols], "int").alias("indicators")
    if keep is not None:
        return df.select(*[F.col(f"`{k}`") for k in keep], ind)
    rest = [F.col(f"`{c}`") for c in df.columns if c not in columns]
    return df.select(*rest, ind)

