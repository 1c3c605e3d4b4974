"""One-pass approximate statistics with stated error bounds.

* Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary),
  whose rank error is n / accuracy; merging summaries is associative, so each
  task builds its own and only the small summaries are shuffled.
* Distinct counts use HyperLogLog++ (``approx_count_distinct``); columns whose
  estimate is small are then counted exactly, which is cheap because their
  values collapse in the map-side aggregation.
* The Kolmogorov-Smirnov statistic is estimated from a grid of quantiles of
  each sample, so only two summaries per column are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwise.functions.columns import clean, clean_double
from tabwise.operators.profile import fill_literal, unpivot_values

RANK_ACCURACY = 10000
KS_GRID = 500
KS_ACCURACY = 2000
DISTINCT_RSD = 0.02
EXACT_BELOW = 1000


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     accuracy: int = RANK_ACCURACY) -> DataFrame:
    """(column_name, q, value) per column and probability; rank error at most n / accuracy."""
    aggs = [F.percentile_approx(clean_double(df, c), list(probs), accuracy).alias(f"_q{i}")
            for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_q{i}").alias("qs"))
            for i, c in enumerate(columns)]
    long = wide.select(F.inline(F.array(*rows)))
    entries = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("qs").alias("value"))
    return long.select("column_name", F.inline(
        F.when(F.col("qs").isNull(), F.transform(F.array(*[F.lit(float(p)) for p in probs]),
                                                 lambda q: F.struct(q.alias("q"),
                                                                    F.lit(None).cast("double").alias("value"))))
        .otherwise(entries)))


def approx_median_fills(df: DataFrame, columns: list[str], accuracy: int = RANK_ACCURACY) -> dict:
    q = approx_quantiles(df, columns, [0.5], accuracy).collect()
    return {r["column_name"]: r["value"] for r in q}


def impute_median_approx(df: DataFrame, columns: list[str], keep: list[str] | None = None,
                         accuracy: int = RANK_ACCURACY) -> DataFrame:
    """Nulls and NaN filled with an approximate median (rank error at most n / accuracy)."""
    fills = approx_median_fills(df, columns, accuracy)
    filled = [fill_literal(df, c, fills.get(c)).alias(c) for c in columns]
    keep = keep or [c for c in df.columns if c not in columns]
    return df.select(*[F.col(f"`{k}`") for k in keep], *filled)


def approx_distinct_levels(df: DataFrame, columns: list[str] | None = None,
                           rsd: float = DISTINCT_RSD, exact_below: int = EXACT_BELOW) -> DataFrame:
    """(column_name, null_count, distinct_estimate) for every column.

    The estimate is HyperLogLog++ with relative standard deviation ``rsd``
    (0.02: within 5% with probability above 0.95); columns estimated below
    ``exact_below`` are recounted exactly.
    """
    columns = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        x = clean(df, c)
        aggs += [F.count(x).alias(f"_n{i}"), F.approx_count_distinct(x, rsd).alias(f"_d{i}")]
    wide = df.agg(*aggs).first()
    est = {c: wide[f"_d{i}"] for i, c in enumerate(columns)}
    nulls = {c: wide["_rows"] - wide[f"_n{i}"] for i, c in enumerate(columns)}
    small = [c for c in columns if est[c] < exact_below]
    if small:
        counts = unpivot_values(df, small).where(F.col("num").isNotNull() | F.col("txt").isNotNull()) \
            .groupBy("column_name", "num", "txt").count().groupBy("column_name").count().collect()
        exact = {r["column_name"]: r["count"] for r in counts}
        for c in small:
            est[c] = exact.get(c, 0)
    rows = [(c, int(nulls[c]), int(est[c])) for c in columns]
    return df.sparkSession.createDataFrame(rows, "column_name string, null_count bigint, distinct_estimate bigint")


def approx_ks(reference: DataFrame, current: DataFrame, columns: list[str],
              grid: int = KS_GRID, accuracy: int = KS_ACCURACY) -> DataFrame:
    """(column_name, n_reference, n_current, statistic) from quantile summaries of each side.

    Each side is summarised by its quantiles at probabilities k / grid; the
    distribution function of a side at x is read off as the share of its
    grid quantiles at or below x, and the statistic is the largest gap over
    all grid points of both sides. The error is at most about 2 / grid plus
    twice the summaries' rank error (1 / accuracy): 0.005 with the defaults.
    """
    probs = [k / grid for k in range(grid + 1)]

    def summary(df: DataFrame, tag: str) -> DataFrame:
        aggs = []
        for i, c in enumerate(columns):
            x = clean_double(df, c)
            aggs += [F.count(x).alias(f"_n{i}"), F.percentile_approx(x, probs, accuracy).alias(f"_q{i}")]
        wide = df.agg(*aggs)
        rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias(f"n_{tag}"),
                         F.col(f"_q{i}").alias(f"q_{tag}")) for i, c in enumerate(columns)]
        return wide.select(F.inline(F.array(*rows)))

    ref, cur = summary(reference, "ref"), summary(current, "cur")
    # Grid points of both sides as rows: at most 2 * (grid + 1) per column, so
    # one window per column is bounded by the grid, not the data.
    pts = ref.select("column_name", F.explode("q_ref").alias("x"), F.lit(1).alias("a"), F.lit(0).alias("b")) \
        .unionByName(cur.select("column_name", F.explode("q_cur").alias("x"), F.lit(0).alias("a"),
                                F.lit(1).alias("b")))
    at = pts.groupBy("column_name", "x").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    w = Window.partitionBy("column_name").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("column_name")
    gaps = at.select("column_name",
                     F.abs(F.try_divide(F.sum("a").over(w), F.sum("a").over(whole))
                           - F.try_divide(F.sum("b").over(w), F.sum("b").over(whole))).alias("gap"))
    stat = gaps.groupBy("column_name").agg(F.max("gap").alias("_d"))
    j = ref.select("column_name", "n_ref").join(cur.select("column_name", "n_cur"), "column_name") \
           .join(stat, "column_name", "left")
    out = F.when((F.col("n_ref") == 0) | (F.col("n_cur") == 0), F.lit(None).cast("double")) \
           .otherwise(F.col("_d"))
    return j.select("column_name", F.col("n_ref").cast("bigint").alias("n_reference"),
                    F.col("n_cur").cast("bigint").alias("n_current"), out.alias("statistic"))
