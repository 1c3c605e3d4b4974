"""Ingestion jobs: raw extract files to typed records, and the current-state employee table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.sources import extract
from tabwise.sources.tables import (hr_table, list_names, output_dir, path_exists, read_table,
                                    source_key, work_dir)


def ingest_extract(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Parses every extract file, writes typed records and quarantined lines, returns the records.

    Each run writes a new folder; rerunning over the same files gives the same tables.
    """
    lines = read_table(spark, tables_dir, "extract_lines")
    checked = extract.checked_lines(lines).persist()
    records, rejected = extract.split_checked(checked)
    out = output_dir(spark, out, "ingest_extract")
    records.write.mode("errorifexists").parquet(os.path.join(out, "records"))
    rejected.write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    checked.unpersist()
    return spark.read.parquet(os.path.join(out, "records"))


def infer_extract_types(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Finds the type of every column of the extract files and writes their lines as one typed table.

    Nothing about the columns is declared: names come from the headers and
    types from all values. Returns one row per column.
    """
    named = extract.named_fields(read_table(spark, tables_dir, "extract_lines")).persist()
    out = output_dir(spark, out, "inferred_extract")
    extract.column_types(named).write.mode("errorifexists").parquet(os.path.join(out, "columns"))
    found = spark.read.parquet(os.path.join(out, "columns"))
    # One entry per header name.
    types = {r["column_name"]: r["inferred_type"] for r in found.orderBy("column_name").collect()}
    extract.typed_table(named, types).write.mode("errorifexists").parquet(os.path.join(out, "records"))
    named.unpersist()
    return found


LATEST_FIRST = ["batch_id", "extracted_at", "record_id"]


def latest_per_employee(rows: DataFrame) -> DataFrame:
    """One row per employee_number: greatest batch_id, then extracted_at, then record_id.

    ``max_by`` is a partial aggregate, so each task keeps one candidate per
    employee before the shuffle, whatever the skew of employees.
    """
    cols = rows.columns
    best = rows.where(F.col("employee_number").isNotNull()).groupBy("employee_number").agg(
        F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]),
                 F.struct(*[F.col(c) for c in LATEST_FIRST])).alias("_r"))
    return best.select(*[F.col(f"_r.`{c}`").alias(c) for c in cols])


def upsert_current(spark: SparkSession, incoming: DataFrame, state_dir: str) -> DataFrame:
    """Merges ``incoming`` rows into the current-state table kept under ``state_dir``.

    Versions are written side by side (``v=<n>``, never reused) and a version
    becomes current only when its ``_SUCCESS`` marker exists, so a stopped run
    leaves the previous version in place and a rerun redoes the merge into a
    new version. Merging is a latest-wins reduction, so merging the same rows
    twice changes nothing.
    """
    versions = committed_versions(spark, state_dir)
    if versions:
        current = spark.read.parquet(os.path.join(state_dir, f"v={versions[-1]}"))
        merged = latest_per_employee(current.unionByName(incoming.select(*current.columns)))
    else:
        merged = latest_per_employee(incoming)
    used = [int(d[2:]) for d in list_names(spark, state_dir) if d.startswith("v=")]
    path = os.path.join(state_dir, f"v={max(used, default=-1) + 1}")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def committed_versions(spark: SparkSession, state_dir: str) -> list[int]:
    """Version numbers whose write finished (their ``_SUCCESS`` marker exists)."""
    return sorted(int(d[2:]) for d in list_names(spark, state_dir) if d.startswith("v=")
                  and path_exists(spark, os.path.join(state_dir, d, "_SUCCESS")))


def merged_batches(spark: SparkSession, state_dir: str) -> set[tuple]:
    """What has been merged: (batch_id, rows, latest extracted_at as text) of each batch at each merge."""
    log = os.path.join(state_dir, "merged_batches")
    return {tuple(r) for r in spark.read.parquet(log).collect()} if path_exists(spark, log) else set()


def upsert_employee_current(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merges monthly batches into the one-row-per-employee current table, incrementally.

    A batch is merged when it is new or has other rows than at its last
    merge, by their number and latest extraction time, so late rows arrive
    and a plain rerun changes nothing. All such batches are merged in one step.
    """
    state_dir = state_dir or work_dir(spark, "employee_current", source_key(tables_dir))
    table = hr_table(spark, tables_dir)
    seen = table.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.max("extracted_at").cast("string").alias("latest"))
    done = merged_batches(spark, state_dir)
    pending = [tuple(r) for r in seen.collect() if tuple(r) not in done]
    if pending:
        changed = table.where(F.col("batch_id").isin([b for b, _, _ in pending]))
        result = upsert_current(spark, changed, state_dir)
        spark.createDataFrame(pending, seen.schema).write.mode("append").parquet(os.path.join(state_dir, "merged_batches"))
        return result
    versions = committed_versions(spark, state_dir)
    if not versions:
        return latest_per_employee(table.limit(0))
    return spark.read.parquet(os.path.join(state_dir, f"v={versions[-1]}"))


CURRENT_EMPLOYEE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_number
                               ORDER BY batch_id DESC, extracted_at DESC, record_id DESC) AS rn
  FROM employee_records WHERE employee_number IS NOT NULL) WHERE rn = 1
"""
