"""Best-fit packing of token pieces into sequences of a fixed capacity.

Only lengths matter for where a piece goes, and there are at most
``capacity`` different lengths. The packing is therefore worked out once on
the table of piece counts by length, as groups of sequences filled alike,
and each piece finds its place from its rank among the pieces of its length.
Work and memory on the driver depend on the capacity, not on the corpus.

Large pieces, above a third of the capacity, fit at most two to a sequence:
from the longest down, each is matched with the longest other that still
fits. Smaller pieces then go, longest first, into the fullest sequence that
still has room for them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.llm.common import ROWS_PER_CELL, numbered


def pack_counts(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Groups of sequences filled alike: (how many, [(length, pieces of it in each sequence), ...])."""
    left = {n: c for n, c in counts.items() if c}
    large = sorted(n for n in left if 3 * n > capacity)
    open_bins: dict[int, list] = {}
    gaps: list[int] = []

    def put(gap: int, bins: int, fill: list[tuple[int, int]]) -> None:
        if bins:
            if gap not in open_bins:
                insort(gaps, gap)
                open_bins[gap] = []
            open_bins[gap].append((bins, fill))

    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        partner = large[at] if at >= 0 else None
        if partner == longest and left[longest] == 1:
            partner = large[at - 1] if at > 0 else None
        if partner is None:
            bins, fill = left[longest], [(longest, 1)]
        elif partner == longest:
            bins, fill = left[longest] // 2, [(longest, 2)]
        else:
            bins, fill = min(left[longest], left[partner]), [(longest, 1), (partner, 1)]
        put(capacity - sum(n * k for n, k in fill), bins, fill)
        for n, k in fill:
            left[n] -= k * bins
            if not left[n]:
                large.remove(n)
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        todo = left[n]
        while todo:
            at = bisect_left(gaps, n)
            if at == len(gaps):
                put(capacity, -(-todo // (capacity // n)), [])
                continue
            gap = gaps[at]
            bins, fill = open_bins[gap].pop()
            if not open_bins[gap]:
                del open_bins[gap], gaps[at]
            each = min(gap // n, todo)
            full = min(bins, todo // each)
            put(gap - each * n, full, [*fill, (n, each)])
            put(gap, bins - full, fill)
            todo -= full * each
    return [group for groups in open_bins.values() for group in groups]


def _places(groups: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """Rows (length, first rank, pieces per sequence, first sequence, offset), by length and rank."""
    rows, taken, sequence = [], {}, 0
    for bins, fill in groups:
        offset = 0
        for n, each in fill:
            rows.append((n, taken.get(n, 0), each, sequence, offset))
            taken[n] = taken.get(n, 0) + bins * each
            offset += n * each
        sequence += bins
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens (column ``length``).

    ``pieces`` is read twice, so it should be a saved table. Places within a
    sequence have no gaps. Equal lengths are told apart by ``doc_id`` and
    ``piece``; repeated rows each get a place of their own. Other columns
    are carried along. An empty table gives an empty table.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(not 0 < n <= capacity for n in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    places = _places(pack_counts(counts, capacity))
    cells = 16 + max(counts.values(), default=0) // ROWS_PER_CELL
    ranked = numbered(pieces, "length", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(cells)), ["doc_id", "piece"])
    schema = ranked.drop("rank").schema.add("sequence_id", "long").add("offset", "long")
    span = int(places[:, 1].max(initial=0)) + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.unique(places[:, 0])
        starts = np.searchsorted(lengths, places[:, 0]) * span + places[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            rank = batch.column("rank").to_numpy(zero_copy_only=False)
            key = np.searchsorted(lengths, length) * span + np.minimum(rank, span - 1)
            row = places[np.searchsorted(starts, key, side="right") - 1]
            nth = rank - row[:, 1]
            batch = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(row[:, 3] + nth // row[:, 2]), pa.array(row[:, 4] + nth % row[:, 2] * length)],
                names=[*batch.schema.names, "sequence_id", "offset"])

    return ranked.mapInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each packed sequence, from pieces that still carry ``ids``: one row per sequence."""
    parts = F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), F.unhex(F.array_join(parts["ids"], "")).alias("ids"))
