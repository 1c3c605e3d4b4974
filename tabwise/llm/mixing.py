"""Mixing sources to target weights by systematic sampling.

Each document of a source is expected the same number of times, its source's
target over its source's size. The running sum of these expectations, from
one random offset per source, crosses whole numbers; a document is taken once
for each crossing. Documents are ordered by size first, so every size class
gives its share and the words taken stay close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwise.llm.common import ROWS_PER_CELL, numbered, saved

WORD = r"[^\x20\x09-\x0D]+"


def source_key(source: Column) -> Column:
    """A text that is never null and sorts sources by code point, null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source))


def targets(sources: DataFrame, total: float, most: float) -> DataFrame:
    """Adds ``target`` to rows of (``key``, ``source_size``, ``weight``).

    ``total`` is shared by weight; no target exceeds ``most`` times its
    source's size, and what is cut off is shared again among the others by
    weight. Each pass settles the sources that reach their limit at the
    current rate and is one small aggregate; the table is never collected.
    """
    limit = F.col("source_size") * most
    rate, settled = 0.0, -1
    while True:
        full = limit <= F.col("weight") * rate if settled >= 0 else F.lit(False)
        r = sources.agg(F.count(F.when(full, 1)).alias("n"),
                        F.sum(F.when(full, limit).otherwise(0.0)).alias("used"),
                        F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weights")).first()
        if r["n"] == settled or not r["weights"]:
            return sources.withColumn("target", F.least(limit, F.col("weight") * rate) if r["weights"] else limit)
        rate, settled = (total - r["used"]) / r["weights"], r["n"]


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        seed: int = 7, carry: bool = False) -> DataFrame:
    """How often each document enters a mix: ``copies``, with ``size``, ``source_size`` and ``target``.

    ``weights`` go to the sources in code point order, null last, and repeat.
    Sizes are numbers of words. The mix holds ``share`` times all words, and
    no document more than ``most`` times. Returns one row per row of
    ``docs`` with its ``doc_id`` and ``source``. A null text has size 0.
    Repeated rows are counted and drawn one by one. With ``carry`` each row
    also brings its document as the struct ``row``.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", words.alias("size"), source_key(F.col("source")).alias("key"),
                        *[F.struct("*").alias("row")] * carry)
    if not carry:
        sized = saved(sized, "sizes")
    sources = sized.groupBy("key").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    nth = F.row_number().over(Window.orderBy("key")) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = saved(sources.withColumn("weight", F.get(cycle, (nth % len(weights)).cast("int"))), "sources")
    totals = sources.agg(F.sum("source_size"), F.max("n_docs")).first()
    sources = targets(sources, share * (totals[0] or 0), most)
    cells = 1 + (totals[1] or 0) // ROWS_PER_CELL
    by_size = F.floor(F.log2(F.col("size") + 1) * 4) * cells + F.pmod(F.xxhash64("doc_id"), F.lit(cells))
    ranked = numbered(sized, "key", by_size, ["size", "doc_id"]).join(sources, "key")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    crossed = F.floor((F.col("rank") + 1) * each + offset) - F.floor(F.col("rank") * each + offset)
    return ranked.select("doc_id", "source", "size", "source_size", "target",
                         F.least(crossed, F.lit(int(most))).alias("copies"), *["row"] * carry)
