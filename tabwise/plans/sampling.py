"""Sampling jobs: labelled splits, reference/current splits and simulated drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.functions.columns import label_from_text
from tabwise.operators import sampling
from tabwise.sources.tables import hr_table

TEST_SHARE = 0.2
SPLIT_SEED = 75
PERTURB_SEED = 42
SIMULATION_BATCH = "2026-06"
KEYS = ["record_id", "extracted_at"]


def labelled(df: DataFrame, target: str = "attrition") -> DataFrame:
    """Rows whose target is yes or no (trimmed, any case), with ``label`` 1 or 0."""
    return df.withColumn("label", label_from_text(F.col(target))).where(F.col("label").isNotNull())


def split_labelled(df: DataFrame, share: float = TEST_SHARE, seed: int = SPLIT_SEED,
                   content: list[str] | None = None) -> DataFrame:
    """Adds ``side`` (train or test) to labelled rows: exact sizes, class shares kept."""
    picked = sampling.stratified_pick(df, "label", share, seed, "split", content)
    return picked.withColumn("side", F.when(F.col("chosen"), F.lit("test")).otherwise(F.lit("train"))) \
                 .drop("chosen")


def stratified_split(spark: SparkSession, tables_dir: str, share: float = TEST_SHARE,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Labelled extract rows split into train and test, repeatably for a seed."""
    df = hr_table(spark, tables_dir)
    content = list(df.columns)
    out = split_labelled(labelled(df), share, seed, content)
    return out.select(*KEYS, "label", "side")


def split_reference_current(df: DataFrame, share: float = TEST_SHARE, seed: int = SPLIT_SEED,
                            target: str = "attrition") -> DataFrame:
    """All columns plus ``side`` (reference or current), stratified by the raw target, NULL a stratum."""
    content = list(df.columns)
    key = F.when(F.col(target).isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), F.col(target)))
    keyed = df.withColumn("_stratum", key)
    picked = sampling.stratified_pick(keyed, "_stratum", share, seed, "split", content)
    side = F.when(F.col("chosen"), F.lit("current")).otherwise(F.lit("reference"))
    return picked.withColumn("side", side).drop("chosen", "_stratum").select(*content, "side")


def split_batch(spark: SparkSession, tables_dir: str, batch: str = SIMULATION_BATCH,
                share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """One batch split into a reference sample and a simulated current sample."""
    return split_reference_current(hr_table(spark, tables_dir, batch), share, seed)


def perturb_scale(spark: SparkSession, tables_dir: str, batch: str = SIMULATION_BATCH,
                  seed: int = PERTURB_SEED) -> DataFrame:
    """A simulated pay rise: each monthly income times its own draw in [1.15, 1.45]."""
    df = hr_table(spark, tables_dir, batch)
    out = sampling.perturb_scale(df, "monthly_income", 1.15, 1.45, seed, out="monthly_income_new")
    return out.select(*KEYS, "monthly_income", "monthly_income_new")


def perturb_noise(spark: SparkSession, tables_dir: str, batch: str = SIMULATION_BATCH,
                  seed: int = PERTURB_SEED) -> DataFrame:
    """Simulated longer commutes: normal noise (mean 4, deviation 1.5), clipped below at 1."""
    df = hr_table(spark, tables_dir, batch)
    out = sampling.perturb_noise(df, "distance_from_home", 4.0, 1.5, 1.0, seed,
                                 out="distance_from_home_new")
    return out.select(*KEYS, "distance_from_home", "distance_from_home_new")


def perturb_resample(spark: SparkSession, tables_dir: str, batch: str = SIMULATION_BATCH,
                     seed: int = PERTURB_SEED) -> DataFrame:
    """A simulated older workforce: a fifth of the rows get a whole-number age from 45 to 60."""
    df = hr_table(spark, tables_dir, batch)
    out = sampling.perturb_resample(df, "age", 0.2, 45, 60, seed, out="age_new")
    return out.select(*KEYS, "age", "age_new", "chosen")


def perturb_overwrite(spark: SparkSession, tables_dir: str, batch: str = SIMULATION_BATCH,
                      seed: int = PERTURB_SEED) -> DataFrame:
    """More overtime and a department shift: 30% of rows get Yes, independently 20% get Sales."""
    df = hr_table(spark, tables_dir, batch)
    a = sampling.perturb_overwrite(df, "over_time", 0.3, "Yes", seed, out="over_time_new")
    b = sampling.perturb_overwrite(a, "department", 0.2, "Sales", seed, out="department_new")
    return b.select(*KEYS, "over_time", "department", "over_time_new", "department_new")


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced weights of the attrition label classes."""
    return sampling.class_weights(labelled(hr_table(spark, tables_dir)))


CLASS_WEIGHTS_SQL = """
WITH l AS (SELECT CASE lower(trim(attrition)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label
           FROM employee_records),
     c AS (SELECT label, count(*) AS row_count FROM l WHERE label IS NOT NULL GROUP BY label)
SELECT label, row_count::BIGINT AS row_count,
       (SELECT sum(row_count) FROM c) / ((SELECT count(*) FROM c) * row_count) AS weight FROM c
"""
