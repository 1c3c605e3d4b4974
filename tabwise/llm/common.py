"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwise.sources.tables import fresh_dir

# Rows that one ranking task should sort.
ROWS_PER_CELL = 500_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the cluster's shared folder and read back.

    Later stages then start from files every executor can read, whatever
    happens to the machines that computed them, and Spark knows their size.
    """
    path = fresh_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pieces(batches: Iterable[pa.RecordBatch], most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded size, so that what a task makes of one at a time stays small.

    Spark counts rows when it cuts batches, however long their texts are. A
    row that is larger alone comes by itself. Memory that Arrow keeps for later
    is given back after each of Spark's batches, since workers live on.
    """
    for batch in batches:
        pa.default_memory_pool().release_unused()
        ahead = [batch]
        while ahead:
            part = ahead.pop()
            if part.num_rows > 1 and part.nbytes > most_bytes:
                half = part.num_rows // 2
                ahead += [part.slice(half), part.slice(0, half)]
            else:
                yield part
    pa.default_memory_pool().release_unused()


def in_share(doc_id: Column, modulus: int, remainder: int) -> Column:
    """Whether a document belongs to one of ``modulus`` fixed shares of all ids; never for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % modulus == remainder, F.lit(False))


def numbered(df: DataFrame, group: str, cell: Column, order: list[str]) -> DataFrame:
    """Adds ``rank``: 0-based and gapless within ``group``, following (``cell``, ``order``).

    ``group`` must not be null. The rows of a group are cut into cells; cell
    sizes become offsets in a small table and each task ranks single cells,
    so no group has to fit one task.
    """
    df = df.withColumn("_cell", cell)
    sizes = df.groupBy(group, "_cell").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, "_cell").orderBy(*order)
    return (df.join(offsets, [group, "_cell"])
            .withColumn("rank", F.col("_offset") + F.row_number().over(inside) - 1)
            .drop("_cell", "_offset"))
