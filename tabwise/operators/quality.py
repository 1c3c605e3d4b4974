"""Validation and profiling of a table before it is used.

Whole-row repeats are found by grouping on a 128-bit digest of the row
(two independent 64-bit hashes plus a mask of NULL positions) instead of the
rows themselves: the shuffle then moves 16 bytes per distinct row rather than
every column, including free-text columns that can be kilobytes long.
NULL equals NULL and NaN equals NaN in that comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwise.functions.columns import (clean_double, is_missing, round_half_up, row_digest)
from tabwise.operators.profile import (column_moments, medians_from_counts, mode_text,
                                       modes_from_counts, numeric_columns, value_counts)


def null_mask(df: DataFrame, names: list[str] | None = None) -> Column:
    """A text of 0/1 flags marking which columns are NULL."""
    names = names or df.columns
    return F.concat(*[F.when(F.col(f"`{n}`").isNull(), F.lit("1")).otherwise(F.lit("0"))
                      for n in names])


def row_key(df: DataFrame, names: list[str] | None = None) -> Column:
    """A 128-bit content key of the row: two seeded 64-bit hashes and the NULL mask."""
    names = names or df.columns
    cols = [F.col(f"`{n}`") for n in names]
    mask = null_mask(df, names)
    return F.struct(F.xxhash64(F.lit(17), mask, *cols).alias("h1"),
                    F.xxhash64(F.lit(91), mask, *cols).alias("h2"))


def null_cells(df: DataFrame, names: list[str] | None = None) -> Column:
    """Number of NULL or NaN cells in the row."""
    names = names or df.columns
    total = F.lit(0)
    for n in names:
        total = total + is_missing(df, n).cast("int")
    return total


def null_percentage(nulls: Column, rows: Column, width: int) -> Column:
    """Percentage of cells that are null, to 2 places; 0 for a table without rows."""
    cells = rows.cast("double") * F.lit(float(width))
    return F.when(rows == 0, F.lit(0.0)).otherwise(
        round_half_up(F.lit(100.0) * nulls.cast("double") / cells, 2))


def quality_by(df: DataFrame, by: list[str], label: str | None = None) -> DataFrame:
    """Row count, NULL/NaN cells, their percentage and whole-row repeats per group of ``by``.

    With ``label`` also counts rows whose label is NULL (``label_nulls``).
    """
    width = len(df.columns)
    keyed = df.select(*[F.col(f"`{b}`") for b in by], row_key(df).alias("_k"),
                      null_cells(df).alias("_nulls"),
                      (F.col(f"`{label}`").isNull().cast("int") if label else F.lit(0)).alias("_ln"))
    per_row = keyed.groupBy(*by, "_k").agg(F.count(F.lit(1)).alias("_c"),
                                           F.sum("_nulls").alias("_nulls"),
                                           F.sum("_ln").alias("_ln"))
    agg = per_row.groupBy(*by).agg(F.sum("_c").alias("row_count"),
                                   F.sum("_nulls").alias("null_cells"),
                                   (F.sum("_c") - F.count(F.lit(1))).alias("duplicate_rows"),
                                   F.sum("_ln").alias("label_nulls"))
    cols = [*by, F.col("row_count").cast("bigint").alias("row_count"),
            F.col("null_cells").cast("bigint").alias("null_cells"),
            null_percentage(F.col("null_cells"), F.col("row_count"), width).alias("null_pct"),
            F.col("duplicate_rows").cast("bigint").alias("duplicate_rows")]
    if label:
        cols.append(F.col("label_nulls").cast("bigint").alias("label_nulls"))
    return agg.select(*cols)


def quality_report(df: DataFrame) -> DataFrame:
    """One row: row_count, null_cells, null_pct (2 places) and duplicate_rows."""
    width = len(df.columns)
    per = quality_by(df, [])
    rows = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    nulls = F.coalesce(F.col("null_cells"), F.lit(0)).cast("bigint")
    return per.select(rows.alias("row_count"), nulls.alias("null_cells"),
                      null_percentage(nulls, rows, width).alias("null_pct"),
                      F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def duplicate_rows(df: DataFrame, show: list[str]) -> DataFrame:
    """Each distinct row occurring more than once: the ``show`` columns and extra_copies."""
    keyed = df.select(*[F.col(f"`{s}`") for s in show], row_key(df).alias("_k"))
    g = keyed.groupBy("_k").agg(*[F.first(F.col(f"`{s}`")).alias(s) for s in show],
                                F.count(F.lit(1)).alias("_c"))
    return g.where(F.col("_c") > 1).select(*show, (F.col("_c") - 1).cast("bigint").alias("extra_copies"))


def dedupe(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULLs equal NULLs and NaN equals NaN.

    Rows are dealt out by their values first. Repeats are few, so dropping
    them from each part of the input as well would hold nearly all of its
    rows in the memory of one task, and save little to send.
    """
    return df.repartition(*[F.col(f"`{c}`") for c in df.columns]).dropDuplicates()


def numeric_ranges(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, min_value, max_value) over non-null values; absent columns are skipped."""
    present = [c for c in columns if c in df.columns]
    m = column_moments(df, present)
    return m.select("column_name", "min_value", "max_value")


def check_ranges(df: DataFrame, bounds: dict) -> DataFrame:
    """Per bounded column: its bounds and the values strictly below and above them."""
    aggs, rows = [], []
    for i, (c, (lo, hi)) in enumerate(bounds.items()):
        x = clean_double(df, c)
        below = F.count_if(x < F.lit(lo)) if lo is not None else F.lit(0)
        above = F.count_if(x > F.lit(hi)) if hi is not None else F.lit(0)
        aggs += [below.alias(f"_b{i}"), above.alias(f"_a{i}")]
        rows.append(F.struct(F.lit(c).alias("column_name"),
                             F.lit(lo).cast("double").alias("min_value"),
                             F.lit(hi).cast("double").alias("max_value"),
                             F.col(f"_b{i}").cast("bigint").alias("below"),
                             F.col(f"_a{i}").cast("bigint").alias("above"),
                             (F.col(f"_b{i}") + F.col(f"_a{i}")).cast("bigint").alias("violations")))
    if not rows:
        return df.sparkSession.createDataFrame(
            [], "column_name string, min_value double, max_value double, below bigint, "
                "above bigint, violations bigint")
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def plain_number(x: Column) -> Column:
    """A number as text, whole ones without a decimal point."""
    return F.when(x == F.floor(x), F.floor(x).cast("string")).otherwise(x.cast("string"))


def check_domain(df: DataFrame, allowed: dict) -> DataFrame:
    """Values outside each declared set (unexpected) and declared values never seen (absent)."""
    spark = df.sparkSession
    cols = [c for c in allowed if c in df.columns]
    if not cols:
        return spark.createDataFrame([], "column_name string, value string, status string, row_count bigint")
    counts = value_counts(df, cols).select(
        "column_name", F.coalesce("txt", plain_number(F.col("num"))).alias("value"), "cnt")
    expected = spark.createDataFrame([(c, v) for c in cols for v in allowed[c]],
                                     "column_name string, value string")
    j = counts.join(expected.withColumn("_expected", F.lit(True)), ["column_name", "value"], "full")
    return j.where(F.col("_expected").isNull() | F.col("cnt").isNull()).select(
        "column_name", "value",
        F.when(F.col("_expected").isNull(), F.lit("unexpected")).otherwise(F.lit("absent")).alias("status"),
        F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias("row_count"))


def column_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: nulls, distinct values, mode as text and, for numeric columns, summary statistics."""
    counts = value_counts(df, columns).cache()
    nums = numeric_columns(df, columns)
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    modes = modes_from_counts(counts)
    modes = modes.select("column_name", mode_text(modes, df).alias("mode"))
    med = medians_from_counts(counts.where(F.col("column_name").isin(nums)) if nums
                              else counts.where(F.lit(False)))
    med = med.select("column_name", F.col("q0").alias("median"))
    m = column_moments(df, columns)
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                            "column_name string, _pos int")
    j = (names.join(m, "column_name").join(distinct, "column_name", "left")
         .join(modes, "column_name", "left").join(med, "column_name", "left"))
    return j.orderBy("_pos").select(
        "column_name", F.col("nulls").cast("bigint").alias("null_count"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        "mode", "min_value", "max_value", "mean", "median", "stddev")


def digest_sums(df: DataFrame) -> list[Column]:
    """The four 32-bit words of a row's MD5 digest as exact decimals, to be summed over rows."""
    d = row_digest(df)
    return [F.conv(F.substring(d, 1 + 8 * i, 8), 16, 10).cast("decimal(38,0)") for i in range(4)]


def fingerprint(rows: Column, sums: list[Column]) -> Column:
    """SHA-256 of a row count and the four sums of digest words."""
    return F.sha2(F.concat_ws(":", rows.cast("string"), *[F.coalesce(s.cast("string"), F.lit("0")) for s in sums]), 256)


def table_fingerprint(df: DataFrame) -> DataFrame:
    """Row count and an order-free fingerprint of the multiset of rows.

    Each row gets an MD5 digest of its values (NULL, NaN and text told apart);
    the four 32-bit words of the digests are summed as exact decimals over all
    rows, and the fingerprint is the SHA-256 of the count and the four sums.
    Sums are associative, so neither row order nor partitioning matters, and
    adding a repeated row changes every sum.
    """
    agg = df.select(*[w.alias(f"_w{i}") for i, w in enumerate(digest_sums(df))]).agg(
        F.count(F.lit(1)).alias("row_count"), *[F.sum(f"_w{i}").alias(f"_s{i}") for i in range(4)])
    return agg.select(F.col("row_count").cast("bigint").alias("row_count"),
                      fingerprint(F.col("row_count"), [F.col(f"_s{i}") for i in range(4)]).alias("fingerprint"))
