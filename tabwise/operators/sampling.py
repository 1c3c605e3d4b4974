"""Repeatable splits and perturbations driven by content-keyed uniform draws.

A row's draw is a hash of the seed, a salt naming the purpose, and the row's
values, so it does not change with row order, partitioning or executor
count. Exact-size selections ("the k rows with the smallest draw") use
``first_k_by_draw``, which counts rows per draw bucket and ranks only the
rows of the one bucket that holds the cut.
"""

from __future__ import annotations

import math
from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwise.functions.columns import clean, is_floating_type, keyed_uniform
from tabwise.functions.ordered import first_k_by_draw
from tabwise.operators.quality import null_mask


def content_draw(df: DataFrame, seed: int, salt: str, names: list[str] | None = None) -> Column:
    """Uniform [0, 1) draw from the seed, the salt and the row's values (NULL positions included)."""
    names = names or df.columns
    return keyed_uniform(seed, salt, null_mask(df, names), *[F.col(f"`{n}`") for n in names])


def test_count(n: int, share: float) -> int:
    """ceil(share * n) in exact decimal arithmetic (0.07 of 100 is 7, not 8)."""
    return int((Decimal(str(share)) * n).to_integral_value(rounding=ROUND_CEILING))


def largest_remainder(class_counts: dict, total_pick: int) -> dict:
    """Quota per class: floor(n_c * k / n), the rest one each by largest remainder, ties to the smaller class.

    Class keys must be sortable; the caller orders NULL-like keys first.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    quota = {c: (cnt * total_pick) // n for c, cnt in class_counts.items()}
    rest = total_pick - sum(quota.values())
    order = sorted(class_counts, key=lambda c: (-((class_counts[c] * total_pick) % n), c))
    for c in order[:rest]:
        quota[c] += 1
    return quota


def stratified_pick(df: DataFrame, stratum: str, share: float, seed: int, salt: str = "split",
                    names: list[str] | None = None) -> DataFrame:
    """Adds ``chosen``: an exact-size, class-preserving pick of ceil(share * n) rows.

    ``stratum`` must be a non-NULL column. Class counts are collected (one row
    per class); the pick is distributed.
    """
    counts = {r[0]: r[1] for r in df.groupBy(stratum).count().collect()}
    n = sum(counts.values())
    quota = largest_remainder(counts, test_count(n, share)) if n else {}
    spark = df.sparkSession
    stype = df.schema[stratum].dataType.simpleString()
    quota_df = spark.createDataFrame([(k, int(v)) for k, v in quota.items()], f"`{stratum}` {stype}, k bigint")
    d = df.withColumn("_u", content_draw(df, seed, salt, names)) \
          .withColumn("_tie", content_draw(df, seed, salt + ":tie", names))
    picked = first_k_by_draw(d, [stratum], "_u", quota_df, tiebreak=["_tie"])
    return picked.drop("_u", "_tie")


def pick_exact(df: DataFrame, k: int, seed: int, salt: str, names: list[str] | None = None) -> DataFrame:
    """Adds ``chosen`` on exactly ``k`` rows (the smallest draws)."""
    spark = df.sparkSession
    d = df.withColumn("_u", content_draw(df, seed, salt, names)) \
          .withColumn("_tie", content_draw(df, seed, salt + ":tie", names))
    quota = spark.createDataFrame([(int(k),)], "k bigint")
    return first_k_by_draw(d, [], "_u", quota, tiebreak=["_tie"]).drop("_u", "_tie")


def perturb_scale(df: DataFrame, column: str, lo: float, hi: float, seed: int,
                  out: str | None = None) -> DataFrame:
    """Multiplies each non-null value by its own uniform draw in [lo, hi]; NULL and NaN stay."""
    out = out or column
    u = content_draw(df, seed, f"scale:{column}")
    x = F.col(f"`{column}`")
    valid = clean(df, column).isNotNull()
    return df.withColumn(out, F.when(valid, x * (F.lit(lo) + F.lit(hi - lo) * u)).otherwise(x))


def perturb_noise(df: DataFrame, column: str, mean: float, sd: float, floor: float, seed: int,
                  out: str | None = None) -> DataFrame:
    """Adds normal noise (Box-Muller from two draws), then raises results below ``floor`` to it."""
    out = out or column
    u1 = content_draw(df, seed, f"noise1:{column}")
    u2 = content_draw(df, seed, f"noise2:{column}")
    z = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2 * math.pi) * u2)
    x = F.col(f"`{column}`")
    moved = x + F.lit(mean) + F.lit(sd) * z
    valid = clean(df, column).isNotNull()
    return df.withColumn(out, F.when(valid, F.when(moved < F.lit(floor), F.lit(float(floor)))
                                     .otherwise(moved)).otherwise(x))


def chosen_count(n: int, fraction: float) -> int:
    """max(1, floor(fraction * n)) rows, none of an empty table."""
    return 0 if n == 0 else max(1, math.floor(fraction * n))


def perturb_resample(df: DataFrame, column: str, fraction: float, lo: int, hi: int, seed: int,
                     out: str | None = None, flag: str = "chosen") -> DataFrame:
    """On exactly max(1, floor(fraction * n)) rows, draws a whole number from lo to hi inclusive."""
    out = out or column
    k = chosen_count(df.count(), fraction)
    picked = pick_exact(df, k, seed, f"resample:{column}")
    u = content_draw(df, seed, f"value:{column}")
    value = (F.lit(lo) + F.floor(u * F.lit(hi - lo + 1))).cast("double")
    dtype = df.schema[column].dataType
    new = F.when(F.col("chosen"), value.cast(dtype) if not is_floating_type(dtype) else value) \
           .otherwise(F.col(f"`{column}`"))
    res = picked.withColumn(out, new)
    return res.withColumnRenamed("chosen", flag) if flag != "chosen" else res


def perturb_overwrite(df: DataFrame, column: str, fraction: float, value, seed: int,
                      out: str | None = None) -> DataFrame:
    """Sets exactly max(1, floor(fraction * n)) rows of ``column`` to ``value``."""
    out = out or column
    k = chosen_count(df.count(), fraction)
    picked = pick_exact(df, k, seed, f"overwrite:{column}")
    return picked.withColumn(out, F.when(F.col("chosen"), F.lit(value)).otherwise(F.col(f"`{column}`"))) \
                 .drop("chosen")


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """(label, row_count, weight): weight = n / (k * n_class), so each class weighs n / k."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"))
    tot = counts.agg(F.sum("row_count").alias("_n"), F.count(F.lit(1)).alias("_k"))
    j = counts.withColumn("_all", F.lit(0)).join(tot.withColumn("_all", F.lit(0)), "_all")
    return j.select(label, "row_count",
                    (F.col("_n") / (F.col("_k") * F.col("row_count"))).alias("weight"))
