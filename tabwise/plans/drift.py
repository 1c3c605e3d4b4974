"""Drift jobs: statistics between two extract batches, per-batch drift and the monitor."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.operators import drift as dr
from tabwise.operators.impute import prepare_monitoring
from tabwise.sources.tables import checkpointed, hr_table, load_spec, output_dir

REFERENCE_BATCH = "2026-05"
CURRENT_BATCH = "2026-07"
BASELINE_BATCH = "2025-01"
THRESHOLD = 0.05
MAX_DRIFT_SHARE = 0.15


class DriftGateFailed(RuntimeError):
    """Raised by strict monitoring jobs when too many features drifted."""


def batch_drift(reference: DataFrame, current: DataFrame, columns: list[str],
                threshold: float = THRESHOLD, by: list[str] | None = None,
                statistics: set[str] | None = None) -> DataFrame:
    """The drift table of ``current`` (per group of ``by``) against ``reference``.

    One row per (group, column) in ``columns`` order, including columns that
    have no values in a group (their statistics are NULL).
    """
    by = by or []
    numeric = dr.numeric_typed(reference, columns)
    counts = materialised_counts(reference, current, columns, by)
    rows = reference.count()
    table = dr.drift_table(counts, by, columns, numeric, rows, threshold, statistics)
    groups = current.select(*by).distinct() if by else None
    full = dr.with_all_columns(table, groups, columns, by)
    return full.select(
        *by, "column_name", "_pos",
        F.coalesce("n_reference", F.lit(0)).cast("bigint").alias("n_reference"),
        F.coalesce("n_current", F.lit(0)).cast("bigint").alias("n_current"),
        F.coalesce("method", F.lit(dr.default_method(rows))).alias("method"),
        *[c for c in table.columns if c not in by + ["column_name", "n_reference", "n_current", "method"]])


def materialised_counts(reference: DataFrame, current: DataFrame, columns: list[str],
                        by: list[str]) -> DataFrame:
    """The value-count table, checkpointed to the shared folder.

    Every statistic reads it several times; it is bounded by the distinct
    values of the columns, and the checkpoint cuts its lineage so the samples
    are scanned once.
    """
    return checkpointed(dr.drift_counts(reference, current, columns, by))


def _two_batches(spark, tables_dir, reference, current):
    spec = load_spec(spark, tables_dir)
    ref = hr_table(spark, tables_dir, reference)
    cur = hr_table(spark, tables_dir, current)
    return spec, ref, cur


def drift_ks(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_BATCH,
             current: str = CURRENT_BATCH) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic and p-value per numeric column."""
    spec, ref, cur = _two_batches(spark, tables_dir, reference, current)
    t = batch_drift(ref, cur, list(spec.numeric), statistics={"cdf"})
    return t.orderBy("_pos").select("column_name", "n_reference", "n_current",
                                    F.col("ks").alias("statistic"), F.col("ks_p").alias("p_value"))


def drift_chi_square(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_BATCH,
                     current: str = CURRENT_BATCH) -> DataFrame:
    """Pearson chi-square test of homogeneity per categorical column."""
    spec, ref, cur = _two_batches(spark, tables_dir, reference, current)
    t = batch_drift(ref, cur, list(spec.categorical), statistics={"chi2"})
    return t.orderBy("_pos").select("column_name", "n_reference", "n_current",
                                    F.col("chi2").alias("statistic"), F.col("chi2_p").alias("p_value"))


def drift_proportion_z(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_BATCH,
                       current: str = CURRENT_BATCH) -> DataFrame:
    """Pooled two-proportion z-test per column with at most two distinct values."""
    spec, ref, cur = _two_batches(spark, tables_dir, reference, current)
    t = batch_drift(ref, cur, spec.features, statistics={"z"})
    return t.where(F.col("k") <= 2).orderBy("_pos").select(
        "column_name", "n_reference", "n_current", F.col("z").alias("statistic"),
        F.col("z_p").alias("p_value"))


def drift_wasserstein(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_BATCH,
                      current: str = CURRENT_BATCH) -> DataFrame:
    """Normalised first Wasserstein distance per numeric column."""
    spec, ref, cur = _two_batches(spark, tables_dir, reference, current)
    t = batch_drift(ref, cur, list(spec.numeric), statistics={"cdf"})
    return t.orderBy("_pos").select("column_name", "n_reference", "n_current",
                                    F.col("wasserstein").alias("distance"))


def drift_jensen_shannon(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_BATCH,
                         current: str = CURRENT_BATCH) -> DataFrame:
    """Jensen-Shannon distance per feature column, numeric columns binned."""
    spec, ref, cur = _two_batches(spark, tables_dir, reference, current)
    t = batch_drift(ref, cur, spec.features, statistics={"bins"})
    return t.orderBy("_pos").select("column_name", "n_reference", "n_current",
                                    F.col("js").alias("distance"))


def drift_psi(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_BATCH,
              current: str = CURRENT_BATCH) -> DataFrame:
    """Population stability index per feature column, numeric columns binned."""
    spec, ref, cur = _two_batches(spark, tables_dir, reference, current)
    t = batch_drift(ref, cur, spec.features, statistics={"bins"})
    return t.orderBy("_pos").select("column_name", "n_reference", "n_current", "psi")


def column_drift(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_BATCH,
                 current: str = CURRENT_BATCH, threshold: float = THRESHOLD) -> DataFrame:
    """Drift method, score and verdict per feature, the method chosen from type and size."""
    spec, ref, cur = _two_batches(spark, tables_dir, reference, current)
    t = batch_drift(ref, cur, spec.features, threshold)
    return t.orderBy("_pos").select("column_name", "method", "score",
                                    F.lit(float(threshold)).alias("threshold"),
                                    F.coalesce("drifted", F.lit(False)).alias("drifted"))


def score_prepared(reference: DataFrame, current: DataFrame, features: list[str],
                   threshold: float, max_share: float) -> tuple[DataFrame, DataFrame]:
    """Drift report rows of two prepared samples, plus the per-value counts behind them."""
    # A column without values on one side is text there, and is compared value by value.
    numeric = [c for c in dr.numeric_typed(reference, features) if c in dr.numeric_typed(current, features)]
    counts = materialised_counts(reference, current, features, [])
    rows = reference.count()
    table = dr.drift_table(counts, [], features, numeric, rows, threshold)
    full = dr.with_all_columns(table, None, features, [])
    drifted = F.coalesce("drifted", F.lit(False))
    total = len(features)
    report = full.select(
        "column_name", "_pos", dr.kind(F.coalesce("numeric", F.lit(False)), F.coalesce("k", F.lit(0)))
        .alias("kind"), F.coalesce("method", F.lit(dr.default_method(rows))).alias("method"), "score", F.lit(float(threshold)).alias("threshold"),
        drifted.alias("drifted"))
    share = report.agg((F.count_if("drifted") / F.lit(float(total)) if total else F.lit(0.0))
                       .alias("drift_share"))
    report = report.withColumn("_all", F.lit(0)) \
        .join(share.withColumn("_all", F.lit(0)), "_all").drop("_all")
    report = report.withColumn("passed", F.col("drift_share") <= F.lit(float(max_share)))
    return report, counts


def _write_report(spark, report: DataFrame, counts: DataFrame, out: str) -> DataFrame:
    report.orderBy("_pos").drop("_pos").coalesce(1).write.mode("errorifexists").parquet(
        os.path.join(out, "drift"))
    counts.write.mode("errorifexists").parquet(os.path.join(out, "value_counts"))
    return spark.read.parquet(os.path.join(out, "drift"))


def _gate(written: DataFrame, strict: bool, max_share: float, out: str) -> None:
    if strict:
        row = written.select("drift_share").first()
        if row is not None and row["drift_share"] > max_share:
            raise DriftGateFailed(f"drift share {row['drift_share']:.4f} exceeds {max_share}; see {out}")


def monitor_drift(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_BATCH,
                  current: str = CURRENT_BATCH, threshold: float = THRESHOLD,
                  max_share: float = MAX_DRIFT_SHARE, strict: bool = True,
                  out: str | None = None) -> DataFrame:
    """Prepares both batches on their own statistics, scores drift, writes the report.

    Writes the per-column drift table and each side's value counts; with
    ``strict`` raises ``DriftGateFailed`` when the drifted share exceeds ``max_share``.
    """
    spec, ref, cur = _two_batches(spark, tables_dir, reference, current)
    features = spec.features
    ref_p = prepare_monitoring(ref, features, retype=True)
    cur_p = prepare_monitoring(cur, features, retype=True)
    report, counts = score_prepared(ref_p, cur_p, features, threshold, max_share)
    out = output_dir(spark, out, "monitor_drift")
    written = _write_report(spark, report, counts, out)
    _gate(written, strict, max_share, out)
    return written


def monitor_drift_report_counts(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_BATCH,
                                current: str = CURRENT_BATCH) -> DataFrame:
    """Rows per value or bin of each feature in both batches, prepared as the monitor does."""
    spec, ref, cur = _two_batches(spark, tables_dir, reference, current)
    return dr.distribution_counts(prepare_monitoring(ref, spec.features), prepare_monitoring(cur, spec.features), spec.features)


def drifted_columns(spark: SparkSession, tables_dir: str, reference: str = REFERENCE_BATCH,
                    current: str = CURRENT_BATCH) -> DataFrame:
    """How many features drifted and their share (position 0), then each of them, lowest score first."""
    report = monitor_drift(spark, tables_dir, reference, current, strict=False)
    hit = dr.drifted_columns(report.where("drifted")).select("column_name", "method", "score", "threshold")
    position = F.row_number().over(Window.orderBy("score", "column_name")).alias("position")
    share = dr.drift_share(report.withColumn("score", F.when(F.col("drifted"), F.col("score"))))
    summary = share.select(F.lit(0).alias("position"), F.col("drifted").alias("drift_count"),
                           F.col("features").alias("total_columns"), F.col("share").alias("drift_share"))
    found = summary.unionByName(hit.select(position, "*"), allowMissingColumns=True)
    return found.select("position", "column_name", "method", "score", "threshold", "drift_count", "total_columns", "drift_share")


SIMULATION_BATCH = "2026-06"
PERTURB_SEED = 42


def simulate_production(current: DataFrame, seed: int = PERTURB_SEED) -> DataFrame:
    """Shifts five features of a prepared sample, as a stress test of the monitor.

    Monthly income times a uniform draw in [1.15, 1.45]; distance from home
    plus normal noise (mean 4, deviation 1.5) raised to at least 1; a fifth of
    the rows get a whole-number age from 45 to 60; 30% get overtime Yes and
    20% department Sales.
    """
    from tabwise.operators import sampling

    out = sampling.perturb_scale(current, "monthly_income", 1.15, 1.45, seed)
    out = sampling.perturb_noise(out, "distance_from_home", 4.0, 1.5, 1.0, seed)
    out = sampling.perturb_resample(out, "age", 0.2, 45, 60, seed).drop("chosen")
    out = sampling.perturb_overwrite(out, "over_time", 0.3, "Yes", seed)
    return sampling.perturb_overwrite(out, "department", 0.2, "Sales", seed)


def monitor_drift_simulated(spark: SparkSession, tables_dir: str, batch: str = SIMULATION_BATCH,
                            threshold: float = THRESHOLD, max_share: float = MAX_DRIFT_SHARE,
                            strict: bool = True, out: str | None = None) -> DataFrame:
    """Splits one batch into reference and production, shifts production, scores and writes drift."""
    from tabwise.plans.sampling import split_reference_current

    spec = load_spec(spark, tables_dir)
    features = spec.features
    # The split and the prepared production side are each read by several
    # later steps; checkpoints cut their lineage so each is computed once.
    sides = checkpointed(split_reference_current(hr_table(spark, tables_dir, batch)))
    ref_p = prepare_monitoring(sides.where(F.col("side") == "reference"), features)
    cur_p = checkpointed(prepare_monitoring(sides.where(F.col("side") == "current"), features))
    shifted = simulate_production(cur_p)
    report, counts = score_prepared(ref_p, shifted, features, threshold, max_share)
    out = output_dir(spark, out, "monitor_drift_simulated")
    written = _write_report(spark, report, counts, out)
    _gate(written, strict, max_share, out)
    return written


def drift_by_batch(spark: SparkSession, tables_dir: str, reference: str = BASELINE_BATCH,
                   threshold: float = THRESHOLD) -> DataFrame:
    """Drift of every feature for every batch against one reference batch, with the share per batch."""
    spec = load_spec(spark, tables_dir)
    table = hr_table(spark, tables_dir)
    ref = table.where(F.col("batch_id") == F.lit(reference))
    cur = table.where(F.col("batch_id") != F.lit(reference))
    return drift_by_group(ref, cur, spec.features, threshold)


def drift_by_group(ref: DataFrame, cur: DataFrame, features: list[str],
                   threshold: float = THRESHOLD) -> DataFrame:
    t = batch_drift(ref, cur, features, threshold, by=["batch_id"])
    drifted = F.coalesce("drifted", F.lit(False))
    t = t.select("batch_id", "column_name", "method", "score",
                 F.lit(float(threshold)).alias("threshold"), drifted.alias("drifted"))
    share = t.groupBy("batch_id").agg((F.count_if("drifted") / F.lit(float(len(features))))
                                      .alias("drift_share"))
    return t.join(share, "batch_id")


def drift_onset(spark: SparkSession, tables_dir: str, reference: str = BASELINE_BATCH,
                threshold: float = THRESHOLD) -> DataFrame:
    """Per feature: the first batch after the reference in which it drifted, and how often it drifted.

    Built on the per-batch drift table, so a column that drifts from some
    month on (a pay rise, a re-organisation) shows where the change began.
    Columns that never drifted have NULL first and last drifted batches.
    """
    spec = load_spec(spark, tables_dir)
    table = hr_table(spark, tables_dir)
    ref = table.where(F.col("batch_id") == F.lit(reference))
    cur = table.where(F.col("batch_id") != F.lit(reference))
    per_batch = drift_by_group(ref, cur, spec.features, threshold)
    return per_batch.groupBy("column_name").agg(
        F.min(F.when(F.col("drifted"), F.col("batch_id"))).alias("first_drifted_batch"),
        F.count_if("drifted").cast("bigint").alias("drifted_batches"),
        F.count(F.lit(1)).cast("bigint").alias("batches"),
        F.max(F.when(F.col("drifted"), F.col("batch_id"))).alias("last_drifted_batch"))
