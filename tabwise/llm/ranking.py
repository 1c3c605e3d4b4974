"""Ranked search of all documents for a set of items, by trees of their shared terms.

Documents are reduced to the terms that some item asks for, the most frequent
first, and those that begin alike share a path of a tree. Every subtree knows
the largest count of each term and the smallest length factor in it, which
bounds the score that any of its documents can reach. Each item's best
documents so far rule out subtrees on the way down; the rest are scored.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tabwise.llm.common import saved

# ASCII letters in lower case, digits and all bytes from 128 on stay; every other byte ends a term.
TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Characters of item texts that are searched for at a time.
BLOCK_CHARS = 2_000_000
# Documents in a tree, and in a subtree that is not divided further.
TREE, LEAF = 4096, 64


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a whole text: runs of ASCII letters and digits and of all other characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(TERMS).split()


@dataclass(frozen=True)
class Items:
    """What the items of a block ask for: their weighted terms one after another, and where each item's begin."""

    ids: list
    starts: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    @staticmethod
    def of(asked: dict[object, Counter], weights: dict[bytes, tuple[int, int]]) -> Items:
        """From each item's terms, and of every term worth looking for its number and weight."""
        ids, starts, term, weight = [], [], [], []
        for item, counts in asked.items():
            found = [(weights[t][0], weights[t][1] * n) for t, n in counts.items() if t in weights]
            if found:
                ids.append(item)
                starts.append(len(term))
                term += [t for t, _ in found]
                weight += [w for _, w in found]
        return Items(ids, np.array(starts, np.int64), np.array(term, np.int64), np.array(weight, np.int64))

    def only(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, terms and weights of some of the items."""
        sizes = np.diff(self.starts, append=len(self.term))[some]
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.starts[some] - starts, sizes)
        return starts, self.term[at], self.weight[at]


def gain(tf: np.ndarray, m: np.ndarray | int) -> np.ndarray:
    """What a term of weight one adds to the score of a document that holds it ``tf`` times."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * m)


@dataclass
class Node:
    """Documents ``start`` to ``stop`` of a tree, with the bounds that hold for all of them."""

    start: int
    stop: int
    most: np.ndarray
    least_m: int
    below: list[Node]


class Tree:
    """Documents by their ascending term numbers; those with a common beginning lie side by side."""

    def __init__(self, ids: list[int], m: np.ndarray, terms: list[np.ndarray], tf: list[np.ndarray], n_terms: int):
        paths = [t.astype(">u4").tobytes() for t in terms]
        order = sorted(range(len(ids)), key=paths.__getitem__)
        self.ids, self.m = [ids[i] for i in order], m[order]
        self.terms, self.tf = [terms[i] for i in order], [tf[i] for i in order]
        self.n_terms = n_terms
        self.root = self._node(0, len(ids))

    def _node(self, start: int, stop: int) -> Node:
        below = []
        if stop - start > LEAF:
            # Paths are sorted, so what the first and the last one share, all share.
            first, last = self.terms[start], self.terms[stop - 1]
            shared = min(len(first), len(last))
            apart = np.flatnonzero(first[:shared] != last[:shared])
            depth = int(apart[0]) if len(apart) else shared
            step = [int(t[depth]) if len(t) > depth else -1 for t in self.terms[start:stop]]
            ends = [*(np.flatnonzero(np.diff(step)) + 1 + start).tolist(), stop]
            at = start
            # Branches of few documents share a node.
            for end, after in zip(ends, [*ends[1:], None], strict=True):
                if after is None or after - at > LEAF:
                    below.append((at, end))
                    at = end
            if len(below) == 1:
                below = [(i, min(i + LEAF, stop)) for i in range(start, stop, LEAF)]
            below = [self._node(a, b) for a, b in below]
        if below:
            return Node(start, stop, np.maximum.reduce([b.most for b in below]), min(b.least_m for b in below), below)
        most = np.zeros(self.n_terms, np.int64)
        np.maximum.at(most, np.concatenate(self.terms[start:stop]), np.concatenate(self.tf[start:stop]))
        return Node(start, stop, most, int(self.m[start:stop].min()), [])

    def scores(self, node: Node, asked: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        """The score of each document of a node for each item."""
        sizes = [len(t) for t in self.terms[node.start : node.stop]]
        gains = np.zeros((len(sizes), self.n_terms), np.int64)
        row = np.repeat(np.arange(len(sizes)), sizes)
        gains[row, np.concatenate(self.terms[node.start : node.stop])] = gain(
            np.concatenate(self.tf[node.start : node.stop]), self.m[node.start : node.stop][row])
        starts, term, weight = asked
        return np.add.reduceat(gains[:, term] * weight, starts, axis=1)


class Best:
    """The ``k`` best (score, -doc_id) found so far for each item."""

    def __init__(self, items: Items, k: int):
        self.items, self.k = items, k
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in items.ids]
        self.floor = np.ones(len(items.ids), np.int64)

    def search(self, tree: Tree) -> None:
        ahead = [(tree.root, np.arange(len(self.items.ids)))]
        while ahead:
            node, some = ahead.pop()
            asked = self.items.only(some)
            bound = np.add.reduceat(gain(node.most, node.least_m)[asked[1]] * asked[2], asked[0])
            open_ = bound >= self.floor[some]
            if not open_.any():
                continue
            some = some[open_]
            if node.below:
                ahead += [(b, some) for b in reversed(node.below)]
            else:
                self._add(tree, node, some)

    def _add(self, tree: Tree, node: Node, some: np.ndarray) -> None:
        scores = tree.scores(node, self.items.only(some))
        rows, columns = np.nonzero(scores >= self.floor[some])
        for row, item, score in zip(rows.tolist(), some[columns].tolist(), scores[rows, columns].tolist(), strict=True):
            heap, entry = self.heaps[item], (score, -tree.ids[node.start + row])
            if len(heap) < self.k:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self.k:
                self.floor[item] = heap[0][0]


def restricted(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, tf): each document's number of terms, and how often it holds those in ``numbers``."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                found = Counter(filter(numbers.__contains__, words))
                sizes.append(len(words))
                terms.append([numbers[t] for t in found])
                times.append(list(found.values()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                              pa.array(times, pa.list_(pa.int64()))], names=["doc_id", "n", "terms", "tf"])

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(reduce, "doc_id long, n long, terms array<int>, tf array<long>")


def holders(vectors: DataFrame, n_terms: int) -> dict[int, int]:
    """How many documents hold each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "df"])

    return dict(vectors.select("terms").mapInArrow(count, "term long, df long").groupBy("term").sum("df").collect())


def _search(docs: DataFrame, asked: dict[object, Counter], item_type: pa.DataType, schema: str, k: int) -> DataFrame:
    """The best ``k`` documents that each task finds for the items of one block."""
    terms = sorted(set().union(*asked.values()))
    vectors = saved(restricted(docs, {t: i for i, t in enumerate(terms)}), "term-vectors")
    held = holders(vectors, len(terms))
    some = vectors.where("n > 0")
    n_docs, n_all = some.agg(F.count(F.lit(1)), F.sum("n")).first()
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in held.items()}
    # Terms in nearly all documents weigh nothing.
    order = sorted((t for t in held if weight[t] > 0), key=lambda t: (-held[t], t))
    items = Items.of(asked, {terms[t]: (i, weight[t]) for i, t in enumerate(order)})
    place = np.full(len(terms), -1)
    place[order] = np.arange(len(order))
    m = F.expr(f"75 + CAST(25 * CAST(n AS DECIMAL(20, 0)) * {n_docs} DIV {n_all or 1} AS BIGINT)")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(items, k)
        for whole in batches:
            for at in range(0, whole.num_rows, TREE):
                batch = whole.slice(at, TREE)
                ends = np.cumsum(batch.column(2).value_lengths().to_numpy())[:-1]
                found = []
                for i, m_i, t, f in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), np.split(place[batch.column(2).flatten().to_numpy()], ends),
                                        np.split(batch.column(3).flatten().to_numpy(), ends), strict=True):
                    by = np.argsort(t)[np.count_nonzero(t < 0) :]
                    if len(by):
                        found.append((i, m_i, t[by], f[by]))
                if found:
                    ids, ms, vectors, counts = zip(*found, strict=True)
                    best.search(Tree(list(ids), np.array(ms), list(vectors), list(counts), len(order)))
        rows = [(item, -doc, score) for item, heap in zip(items.ids, best.heaps, strict=True) for score, doc in heap]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((item_type, pa.int64(), pa.int64()))],
                                         names=["item_id", "doc_id", "score"])

    if not items.ids:
        return docs.sparkSession.createDataFrame([], schema)
    return some.select("doc_id", m.alias("m"), "terms", "tf").mapInArrow(search, schema)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every item.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal
    scores go by ascending ``doc_id``. An item's score adds up, over its terms
    with repeats, the term's weight (rarer is heavier) times a gain that grows
    with the term's count in the document and shrinks with its length. All
    documents with an id are counted and searched, whole. Null and empty texts
    have no terms. Rows without an item id are left out; texts of one item id
    are one item. Items are taken in blocks of bounded size.
    """
    items = items.where("item_id IS NOT NULL").select("item_id", "text").distinct()
    item_type = pa.int64() if items.schema["item_id"].dataType.typeName() != "string" else pa.string()
    schema = f"item_id {'string' if item_type == pa.string() else 'long'}, doc_id long, score long"
    blocks = 1 + (items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // BLOCK_CHARS
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        rows: list[Row] = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        asked: dict[object, Counter] = {}
        for r in sorted(rows, key=lambda r: r["item_id"]):
            asked.setdefault(r["item_id"], Counter()).update(terms_of(r["text"]))
        if any(asked.values()):
            found = found.union(_search(docs, asked, item_type, schema, k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
