"""Near-duplicate vectors by hashing random projections of their directions.

A vector of length one is projected on random directions, and each projection
is cut into steps of a fixed width; vectors a small distance apart mostly
fall on the same steps. Several tables of combined steps put vectors into
buckets, in which cosines are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwise.llm.buckets import Groups, compare, components, tiles
from tabwise.llm.common import saved
from tabwise.llm.words import mixed

# At cosine 0.98 two vectors share one of the tables with probability 0.99, and closer ones nearly always.
TABLES, PROJECTIONS, WIDTH = 16, 16, 2.0


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers, and not all of them zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def near_vectors(vectors: DataFrame, least: float = 0.98, seed: int = 11) -> DataFrame:
    """Links vectors of equal, non-null ``label`` whose cosine is at least ``least``.

    Returns ``vec_id``, ``n_links``, how many others a row is linked to, and
    ``component_id``, the smallest ``vec_id`` reachable by links, for every
    row. Vectors that are null, zero or hold null or non-finite components
    are linked with nothing, and only vectors of one dimension are compared.
    Equal vectors are linked like others, but stand for one while comparing.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    fit = usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    distinct = saved(rows.where(fit).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                x = _matrix(part.column("embedding"))
                draw = np.random.default_rng([seed, size])
                lines, shift = draw.standard_normal((size, TABLES * PROJECTIONS)), draw.uniform(0, WIDTH, TABLES * PROJECTIONS)
                scaled = x / np.abs(x).max(1, keepdims=True)
                steps = np.floor((scaled / np.linalg.norm(scaled, axis=1, keepdims=True) @ lines + shift) / WIDTH)
                weights = mixed(np.arange(1, PROJECTIONS + 1, dtype=np.uint64))
                keys = (steps.astype(np.int64).view(np.uint64).reshape(len(x), TABLES, -1) * weights).sum(2)
                label = part.column("label").to_numpy().astype(np.int64).view(np.uint64)[:, None]
                keys = mixed(mixed(keys + np.arange(TABLES, dtype=np.uint64)) + mixed(label + np.uint64(size << 32)))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(keys.view(np.int64).tolist(), pa.list_(pa.int64()))], names=["id", "tables"])

    tables = saved(distinct.select("id", "embedding", F.col("label").cast("long").alias("label")).mapInArrow(
        hashed, "id long, tables array<long>"), "tables")
    members = tiles(tables.select(F.explode("tables").alias("bucket"), "id"))
    full = distinct.join(tables, "id").select("id", "embedding", "copies", "tables")

    def linked(rows: pa.Table, pairs) -> pa.Table:
        """Links by row, each pair counted in the first table that brings it together."""
        ids, copies, bucket = (rows[c].to_numpy() for c in ("id", "copies", "bucket"))
        keys = rows["tables"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        sizes = rows["embedding"].combine_chunks().value_lengths().to_numpy()
        x = np.zeros((len(ids), sizes.max()))
        x[np.arange(sizes.max()) < sizes[:, None]] = rows["embedding"].combine_chunks().flatten().to_numpy()
        x /= np.abs(x).max(1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        groups, count = Groups(np.arange(len(ids))), np.zeros(len(ids), np.int64)
        for a, b in pairs:
            near = np.einsum("ij,ij->i", x[a], x[b]) >= least
            a, b = a[near], b[near]
            shared = keys[a] == keys[b]
            first = keys[a, shared.argmax(1)] == bucket[a]
            a, b = a[first], b[first]
            np.add.at(count, a, copies[b])
            np.add.at(count, b, copies[a])
            groups.join(a, b)
        some = np.flatnonzero(count)
        return pa.table({"a": ids[some], "b": ids[groups.root[some]], "links": count[some]})

    found = saved(compare(members.join(full, "id"), linked, "a long, b long, links long"), "vector-links")
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    named = (distinct.join(links, "id", "left").join(components(found.select("a", "b")), "id", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    matched = rows.where(fit).join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return matched.union(rows.where(~fit).select("vec_id", F.lit(0).cast("long"), "vec_id"))
