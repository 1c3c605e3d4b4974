"""Comparing the members of many buckets, however uneven, and joining up what they link.

Buckets are cut into chunks of bounded size, and a tile holds one chunk or a
pair of chunks. All tiles are streamed in key order, many small ones or part
of a large bucket at a time, so neither the number nor the size of buckets
limits a task. Tiles return links that join groups, never all pairs.

Where only the groups matter, ``grouped`` spares a large bucket most of its
pairs: chunks are joined up on their own first, and what is compared after
that are the members outside the bucket's main group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.llm.common import pieces, saved

CHUNK = 1024
TILE = ["bucket", "low", "high"]


def tiles(members: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """(``bucket``, ``id``) rows of buckets with two members or more, once for each tile they belong to.

    Adds ``low`` and ``high``, the chunks a tile compares, and ``part``, the
    member's own. Every two members of a bucket meet in exactly one tile.
    """
    sizes = members.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / chunk).cast("int").alias("parts"),
                                          F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    parted = members.join(sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    parted = parted.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return parted.select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "id")


def grouped(members: DataFrame, links: Callable[[DataFrame], DataFrame], chunk: int = CHUNK) -> DataFrame:
    """(``id``, ``component``) of the ids that ``links`` joins within the buckets of ``members``.

    ``links`` takes tiles and returns links (``a``, ``b``). The tiles also have
    ``known``, equal for ids that are joined already. The result is that of
    comparing every two members of each bucket. Where a bucket's members
    are alike, the work grows with their number, not with its square.
    """
    first = components(links(_chunks(members, chunk)))
    rest = saved(_unsettled(members, first, chunk), "unsettled")
    return first if rest.isEmpty() else components(first.toDF("a", "b").union(links(rest)))


def _chunks(members: DataFrame, chunk: int) -> DataFrame:
    """A tile for each chunk of a bucket; the bucket's smallest id is in all of them and ties them together."""
    sizes = members.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / chunk).cast("int").alias("parts"),
                                          F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    own = F.array(F.pmod(F.xxhash64("id"), "parts").cast("int"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    parted = members.join(sizes, "bucket").withColumn("part", F.explode(F.when(F.col("id") == F.col("hub"), every).otherwise(own)))
    return parted.select("bucket", F.col("part").alias("low"), F.col("part").alias("high"), "part", "id", F.col("id").alias("known"))


def _unsettled(members: DataFrame, joined: DataFrame, chunk: int) -> DataFrame:
    """Tiles for all pairs in buckets of several chunks, but for those within a bucket's largest component."""
    large = members.groupBy("bucket").count().where(F.col("count") > chunk).select("bucket")
    named = (members.join(large, "bucket").join(joined, "id", "left")
             .select("bucket", "id", F.coalesce("component", "id").alias("known")))
    n, most = F.col("count"), F.max("count")
    sizes = (named.groupBy("bucket", "known").count().groupBy("bucket")
             .agg(F.max_by("known", F.struct("count", "known")).alias("main"), F.ceil(most / chunk).cast("int").alias("mains"),
                  F.ceil((F.sum(n) - most) / chunk).cast("int").alias("others")).where("others > 0"))
    main = F.col("known") == F.col("main")
    of = lambda parts: F.pmod(F.xxhash64("id"), parts).cast("int")
    parted = named.join(sizes, "bucket").withColumn("part", F.when(main, F.col("others") + of("mains")).otherwise(of("others")))
    last = F.when(main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    parted = parted.withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    return parted.select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "id", "known")


def compare(rows: DataFrame, work: Callable[[pa.Table, Iterator], pa.Table], schema: str) -> DataFrame:
    """Runs ``work(rows, pairs)`` over all tiles; ``pairs`` yields the places of rows to compare.

    ``rows`` has the columns of ``tiles`` and those that ``work`` needs.
    """
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        last = None
        for batch in pieces(batches):
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(k).to_numpy() for k in TILE])
            new = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
            cut = int(new[-1]) if len(new) else 0
            if waiting and (cut or tuple(keys[:, 0]) != last):
                whole = [*waiting, batch.slice(0, cut)] if cut else waiting
                yield from _worked(whole)
                waiting = []
            elif cut:
                yield from _worked([batch.slice(0, cut)])
            waiting.append(batch.slice(cut))
            last = tuple(keys[:, -1])
        if waiting:
            yield from _worked(waiting)

    def _worked(parts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(parts).combine_chunks()
        return work(table, _pairs(table)).to_batches()

    return rows.repartition(*TILE).sortWithinPartitions(*TILE, "id").mapInArrow(stream, schema)


def _pairs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each row with the next of its tile, then with the second next, and so on."""
    bucket, low, high, part = (table[c].to_numpy() for c in (*TILE, "part"))
    tile = np.cumsum(np.concatenate([[0], (np.diff(low) != 0) | (np.diff(high) != 0) | (bucket[1:] != bucket[:-1])]))
    left, step = np.arange(len(tile)), 0
    while True:
        step += 1
        left = left[left + step < len(tile)]
        left = left[tile[left] == tile[left + step]]
        if not len(left):
            return
        right = left + step
        met = (low[left] == high[left]) | (part[left] != part[right])
        yield left[met], right[met]


class Groups:
    """Which rows are joined so far, for finding links that join something new; rows of equal ``known`` are from the start."""

    def __init__(self, known: np.ndarray):
        _, first, place = np.unique(known, return_index=True, return_inverse=True)
        self.root = first[place]

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.root[left] != self.root[right]

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            a, b = self.root[left], self.root[right]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root != (up := self.root[self.root])).any():
                self.root = up
            still = self.apart(left, right)
            left, right = left[still], right[still]


def components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``): the smallest id reachable from each id in ``links`` (``a``, ``b``).

    Links are turned into stars around ever smaller ids: in turn, the larger
    and the smaller neighbours of every id are linked to the smallest of
    them. That takes about as many rounds as the logarithm of the longest
    chain; each is a table in the shared folder. Ids without links are not
    returned.
    """
    def stars(links: DataFrame, larger: bool) -> DataFrame:
        both = links.union(links.select("b", "a")) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        moved = both.join(least, "a")
        if larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = moved.select("b", "m").union(least).toDF("a", "b")
        return moved.where("a <> b").distinct()

    def digest(links: DataFrame):
        return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = digest(links)
    while before[0]:
        links = saved(stars(stars(links, True), False), "links")
        now = digest(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
