"""Summaries of single batches that add up to those of the whole table.

Row counts, null cells, repeats, fingerprints and value ranges can all be
merged from parts. A table that grows by batches therefore needs each batch
read once: later profiles add up the rows kept in a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.functions.columns import clean_double
from tabwise.operators.quality import digest_sums, fingerprint, null_cells, null_percentage, row_key

SUMS = [f"digest_sum_{i}" for i in range(4)]


def summarize(df: DataFrame, batch: str, numeric: list[str]) -> DataFrame:
    """One row per value of ``batch`` with everything ``combined_report`` and ``combined_ranges`` need.

    A null batch is one of its own. Whole-row repeats are counted within a
    batch; the batch is part of the row, so equal rows never lie in two.
    """
    name = F.col(f"`{batch}`").alias("batch")
    present = [c for c in numeric if c in df.columns]
    values = [f"value_{i}" for i in range(len(present))]
    rows = df.select(name, null_cells(df).alias("nulls"), *[s.alias(n) for n, s in zip(SUMS, digest_sums(df), strict=True)],
                     *[clean_double(df, c).alias(v) for v, c in zip(values, present, strict=True)])
    limits = [F.struct(F.lit(c).alias("column_name"), F.min(v).alias("min_value"), F.max(v).alias("max_value"))
              for v, c in zip(values, present, strict=True)]
    ranges = F.array(*limits).cast("array<struct<column_name:string,min_value:double,max_value:double>>")
    totals = rows.groupBy("batch").agg(F.count(F.lit(1)).alias("row_count"), F.sum("nulls").cast("bigint").alias("null_cells"),
                                       *[F.sum(n).alias(n) for n in SUMS], ranges.alias("ranges"))
    # Only keys are shuffled to find repeats, not what is added up above.
    copies = df.select(name, row_key(df).alias("key")).groupBy("batch", "key").count()
    repeats = copies.groupBy(F.col("batch").alias("of")).agg((F.sum("count") - F.count(F.lit(1))).alias("duplicate_rows"))
    return totals.join(repeats, F.col("batch").eqNullSafe(F.col("of"))).drop("of")


def refreshed(df: DataFrame, batch: str, numeric: list[str], store: str) -> DataFrame:
    """The summaries of all batches of ``df``, reading whole only those that ``store`` lacks.

    A batch whose number of rows has changed since is summarized again; a
    changed value in a batch of the same size is not noticed. Counting rows
    reads the ``batch`` column alone. New summaries are appended to the
    Parquet folder ``store`` and the latest of each batch counts, so a run
    that stops halfway loses nothing. A store belongs to one table and one
    set of columns. The ids of batches to read pass through the driver.
    """
    spark = df.sparkSession
    schema = summarize(df, batch, numeric).withColumn("summarized_at", F.current_timestamp()).schema
    now = df.groupBy(F.col(f"`{batch}`").alias("of")).agg(F.count(F.lit(1)).alias("rows_now"))

    def kept() -> DataFrame:
        latest = (spark.read.schema(schema).parquet(store).groupBy("batch")
                  .agg(F.max_by(F.struct(*schema.names), "summarized_at").alias("s")).select("s.*"))
        return now.join(latest, F.col("batch").eqNullSafe(F.col("of")) & (F.col("row_count") == F.col("rows_now")), "left")

    # An append of no rows makes the folder on the first run.
    spark.createDataFrame([], schema).write.mode("append").parquet(store)
    stale = [r["of"] for r in kept().where("row_count is null").select("of").collect()]
    if stale:
        c = F.col(f"`{batch}`")
        chosen = c.isin([b for b in stale if b is not None])
        new = summarize(df.where(chosen | c.isNull() if None in stale else chosen), batch, numeric)
        new.withColumn("summarized_at", F.current_timestamp()).write.mode("append").parquet(store)
    return kept().drop("of", "rows_now", "summarized_at")


def combined_report(summaries: DataFrame, width: int) -> DataFrame:
    """Quality report and fingerprint of all batches together, for a table of ``width`` columns."""
    counts = ["row_count", "null_cells", "duplicate_rows"]
    total = summaries.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
                          *[F.sum(n).alias(n) for n in SUMS])
    return total.select("row_count", "null_cells",
                        null_percentage(F.col("null_cells"), F.col("row_count"), width).alias("null_pct"),
                        "duplicate_rows", fingerprint(F.col("row_count"), [F.col(n) for n in SUMS]).alias("fingerprint"))


def combined_ranges(summaries: DataFrame) -> DataFrame:
    """Smallest and largest value of each numeric column over all batches."""
    return (summaries.select(F.inline("ranges")).groupBy("column_name")
            .agg(F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value")))
