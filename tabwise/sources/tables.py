"""Reading the tables and the dataset's declared column roles."""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HR_TABLE = "employee_records"
# Fewer rows are not worth a task of their own where many jobs go over the same rows; more take much memory.
MIN_TASK_ROWS, MAX_TASK_ROWS = 5_000, 100_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for written tables and stream checkpoints under the cluster's shared folder.

    The shared folder is the session's ``spark.checkpoint.dir``. When it is
    unset and Spark runs in local mode, a fresh folder is made and set as the
    checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        root = tempfile.mkdtemp(prefix="tabwise-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return os.path.join(root, "tabwise", *parts)


def output_dir(spark: SparkSession, out: str | None, *parts: str) -> str:
    """Where a job writes: the caller's folder, or a new unique folder under ``work_dir``.

    Jobs write with ``errorifexists``, so they never delete or replace files
    they did not make in the same run.
    """
    return out if out is not None else fresh_dir(spark, *parts)


def source_key(path: str) -> str:
    """A short, stable name for an input folder, so state kept for one input is never reused for another."""
    import hashlib
    return hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:12]


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under ``work_dir`` for one run of a job."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext`` checkpoints go to the shared folder; returns it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or os.path.dirname(
        os.path.dirname(work_dir(spark, "x")))
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def partitions_for(rows: int, cores: int) -> int:
    """Into how many partitions to put rows that many jobs go over."""
    return max(1, min(rows // MIN_TASK_ROWS, max(cores, -(-rows // MAX_TASK_ROWS))))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` saved to the shared checkpoint folder with its lineage cut.

    The frame is persisted while the checkpoint is written, so its plan runs
    once rather than once for the count and again for the checkpoint files.
    It is saved in as few partitions as its rows need, since every later use
    starts a task for each.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.persist()
    try:
        parts = partitions_for(df.count(), df.sparkSession.sparkContext.defaultParallelism)
        return df.coalesce(parts).checkpoint(eager=True)
    finally:
        df.unpersist()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system (local, HDFS or object store)."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty when it does not exist."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


@dataclass(frozen=True)
class TableSpec:
    """Declared roles of a dataset's columns, in declared order."""

    target: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    drop: tuple[str, ...] = ()
    positive: str = "Yes"
    bounds: dict = field(default_factory=dict)
    allowed: dict = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        return list(self.numeric) + list(self.categorical)


def load_spec(spark: SparkSession, tables_dir: str, positive: str = "Yes") -> TableSpec:
    """Reads ``column_specs`` into a ``TableSpec``.

    The spec table has one row per declared column, so collecting it is
    bounded by the width of the dataset, not its length.
    """
    rows = read_table(spark, tables_dir, "column_specs").orderBy("position").collect()
    return spec_from_rows(rows, positive)


def spec_from_rows(rows, positive: str = "Yes") -> TableSpec:
    by_role: dict[str, list[str]] = {}
    bounds, allowed = {}, {}
    for r in rows:
        by_role.setdefault(r["role"], []).append(r["column_name"])
        if r["min_value"] is not None or r["max_value"] is not None:
            bounds[r["column_name"]] = (r["min_value"], r["max_value"])
        if r["allowed_values"] is not None:
            allowed[r["column_name"]] = list(r["allowed_values"])
    targets = by_role.get("target", [])
    if len(targets) != 1:
        raise ValueError(f"expected one target column, found {targets}")
    return TableSpec(
        target=targets[0],
        numeric=tuple(by_role.get("numeric", [])),
        categorical=tuple(by_role.get("categorical", [])),
        drop=tuple(by_role.get("drop", [])),
        positive=positive,
        bounds=bounds,
        allowed=allowed,
    )


def hr_table(spark: SparkSession, tables_dir: str, batch: str | None = None) -> DataFrame:
    """The HR extract table, optionally one batch of it."""
    df = read_table(spark, tables_dir, HR_TABLE)
    if batch is not None:
        df = df.where(F.col("batch_id") == F.lit(batch))
    return df
