"""Near-duplicate texts by the Jaccard similarity of their word shingles.

A text's shingles are sampled by minimum hashing, one sample for each bin of
the hash range. The samples are folded into an odd sketch, a bitmap with the
parity of how many fell on each bit: the bits in which two sketches differ
tell how many samples differ, most precisely when few do. Bands of samples
bring similar texts together in buckets, sketches rule out the unlike ones,
and what remains is decided on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.llm.buckets import Groups, compare, grouped
from tabwise.llm.common import pieces, saved
from tabwise.llm.words import WordNumbers, mixed

BIN_BITS = 9
SKETCH_BITS = 10
# A pair at similarity 0.8 shares one of the bands with probability 0.9999.
BANDS, PER_BAND = 24, 5
# Sketches may understate a similarity by this much.
MARGIN = 0.06
# Texts with a likely partner up to which their ids are sent to every executor (16 bytes each).
BROADCAST_IDS = 2_000_000

_numbers = WordNumbers()
_WEIGHTS = mixed(np.arange(1, 33, dtype=np.uint64)) | np.uint64(1)
_PLACES = mixed(np.arange(100, 100 + BANDS * PER_BAND, dtype=np.uint64)) >> np.uint64(64 - BIN_BITS)


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """The ascending distinct numbers of a text's shingles of ``width`` words.

    A text with fewer words has them all as its one shingle, and one without
    words has none.
    """
    words = _numbers.of(text or "")
    size = min(width, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total += words[i : i + n] * _WEIGHTS[i]
    return np.unique(mixed(total))


def samples(found: np.ndarray) -> tuple[int, bytes, list[int]]:
    """Of a shingle set: the number of samples, their odd sketch, and a number for each band.

    An empty bin stands in with the next filled one, so small sets have full
    bands too.
    """
    bins = found >> np.uint64(64 - BIN_BITS)
    first = np.flatnonzero(np.diff(bins, prepend=np.uint64(1 << BIN_BITS)))
    least = found[first]
    odd = np.bincount((mixed(least) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=1 << SKETCH_BITS) & 1
    chosen = least[np.searchsorted(bins[first], _PLACES) % len(least)].reshape(BANDS, PER_BAND)
    bands = mixed((chosen * _WEIGHTS[:PER_BAND]).sum(1) + np.arange(BANDS, dtype=np.uint64))
    return len(least), np.packbits(odd.astype(np.uint8)).tobytes(), bands.view(np.int64).tolist()


def _likely(n: np.ndarray, sketch: np.ndarray, a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Whether two sketches leave a similarity of ``least`` possible."""
    bits = 1 << SKETCH_BITS
    unlike = np.bitwise_count(sketch[a] ^ sketch[b]).sum(1, dtype=np.int64)
    differ = -bits / 2 * np.log(np.maximum(1 - 2 * unlike / bits, 1e-9))
    same = (n[a] + n[b] - differ) / 2
    return same >= least * (same + differ / 2)


def near_texts(docs: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """Groups texts linked by 100 * common shingles >= ``percent`` * all their shingles.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` reachable by links, for every row of ``docs``. Texts without
    words, null ones among them, are linked with nothing. ``percent`` should
    be 80 or more; below that, more bands would be needed. Rows with a null
    ``doc_id`` link nothing and are returned with a null component.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = shingles(text.as_py(), width)
                if len(found) and doc_id is not None:
                    same = np.array([found.sum(), mixed(found ^ _WEIGHTS[0]).sum()])
                    rows.append((doc_id, len(found), same.tobytes(), *samples(found)))
                else:
                    rows.append((doc_id, len(found), None, 0, None, None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.binary(), pa.list_(pa.int64())), strict=True)],
                names=["doc_id", "n_shingles", "content", "n", "sketch", "bands"])
        _numbers.clear()  # Workers live on; later tasks need the memory.

    texts = saved(docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, content binary, n int, sketch binary, bands array<long>"), "sketches")
    # Texts with equal shingle sets are one text from here on.
    first = saved(texts.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("id")), "distinct")
    distinct = texts.join(first.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    members = saved(distinct.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("id")), "bands")

    def likely(rows: pa.Table, pairs) -> pa.Table:
        ids, n = rows["id"].to_numpy(), rows["n"].to_numpy().astype(np.int64)
        bitmap = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
        groups, found = Groups(rows["known"].to_numpy()), [np.zeros((2, 0), np.int64)]
        for a, b in pairs:
            new = groups.apart(a, b)
            a, b = a[new], b[new]
            near = _likely(n, bitmap, a, b, percent / 100 - MARGIN)
            groups.join(a[near], b[near])
            found.append(np.stack([ids[a[near]], ids[b[near]]]))
        return pa.table(dict(zip("ab", np.unique(np.concatenate(found, 1), axis=1), strict=True)))

    sketches = distinct.select(F.col("doc_id").alias("id"), "n", "sketch")
    candidates = saved(grouped(members, lambda pairs: compare(pairs.join(sketches, "id"), likely, "a long, b long")), "candidates")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = [shingles(t.as_py(), width).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"])
        _numbers.clear()

    def linked(rows: pa.Table, pairs) -> pa.Table:
        ids = rows["id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
        groups, found = Groups(rows["known"].to_numpy()), []
        for a, b in pairs:
            new = groups.apart(a, b)
            joined = [(i, j) for i, j in zip(a[new].tolist(), b[new].tolist(), strict=True) if similar(sets[i], sets[j], percent)]
            if joined:
                groups.join(*np.array(joined).T)
                found += joined
        found = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    def decided(pairs: DataFrame) -> DataFrame:
        ids = pairs.select("id").distinct()
        ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
        whole = docs.select(F.col("doc_id").alias("id"), "text").join(ids, "id").dropDuplicates(["id"]).mapInArrow(full, "id long, shingles binary")
        return compare(pairs.join(whole, "id"), linked, "a long, b long")

    found = grouped(candidates.select(F.col("component").alias("bucket"), "id"), decided, 256)
    named = first.join(found, "id", "left").select("content", F.coalesce("component", "id").alias("component_id"))
    return texts.join(named, "content", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two ascending sets share ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)
