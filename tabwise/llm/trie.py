"""A two-level n-gram trie in compact, memory-mapped arrays.

The first level holds the contexts, the second the words seen after each.
Contexts and the pointers to their successors are non-decreasing sequences,
stored in Elias-Fano form: the low bytes as they are, the high parts as a
bitmap with a one for each element and a zero for each step up. Probabilities
and back-off weights are quantised to two bytes on a logarithmic scale, which
reaches down to 1e-16: the share of one word after a context seen 1e15 times.
"""

from __future__ import annotations

import tempfile

import numpy as np

# Successors are told apart by this many bits within their context.
SUCCESSOR_BITS = 40
# A quantised value q > 0 stands for 10 ** (-(q - 1) / STEPS); 0 stands for nothing.
STEPS = 4096.0
LEVELS = (1 << 16) - 1
DISCOUNT = 0.75


def quantised(p: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        q = 1 + np.rint(-STEPS * np.log10(p))
    return np.where(p > 0, np.clip(q, 1, LEVELS), 0).astype(np.uint16)


def restored(q: np.ndarray) -> np.ndarray:
    return np.concatenate([[0.0], 10 ** (-np.arange(LEVELS) / STEPS)])[q]


def mapped(a: np.ndarray) -> np.ndarray:
    """``a`` in an unnamed temporary file that the system pages in and out, gone with the last reference."""
    if not a.size:
        return a
    with tempfile.TemporaryFile() as f:
        a.tofile(f)
        f.flush()
        return np.memmap(f, a.dtype, "r", shape=a.shape)


class Monotone:
    """A non-decreasing sequence of unsigned numbers in Elias-Fano form."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        top = int(values[-1]) if self.n else 0
        self.width = -(-max(0, (top // max(self.n, 1)).bit_length()) // 8)
        self.low = mapped(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.width]))
        high = self._high(values).astype(np.int64)
        bits = np.zeros(-(-(self.n + (int(high[-1]) if self.n else 0) + 2) // 64) * 64, np.uint8)
        bits[high + np.arange(self.n)] = 1
        self.words = mapped(np.packbits(bits).reshape(-1, 8))
        ones = np.cumsum(np.bitwise_count(self.words).sum(1, dtype=np.int64))
        self.before = [np.concatenate([[0], x]) for x in (np.arange(1, len(ones) + 1) * 64 - ones, ones)]
        self.top = int(high[-1]) if self.n else -1

    def _high(self, x: np.ndarray) -> np.ndarray:
        return x >> np.uint64(8 * self.width) if self.width < 8 else np.zeros_like(x)

    def _lows(self, i: np.ndarray) -> np.ndarray:
        out = np.zeros((len(i), 8), np.uint8)
        out[:, : self.width] = self.low[i]
        return out.view("<u8")[:, 0]

    def _select(self, bit: int, k: np.ndarray) -> np.ndarray:
        """Position of the k-th (from 0) one or zero."""
        out = np.empty(len(k), np.int64)
        for at in range(0, len(k), 1 << 16):
            part = k[at : at + (1 << 16)]
            word = np.searchsorted(self.before[bit], part, side="right") - 1
            seen = np.cumsum(np.unpackbits(self.words[word], axis=1) == bit, axis=1, dtype=np.uint8)
            out[at : at + (1 << 16)] = word * 64 + (seen > (part - self.before[bit][word])[:, None]).argmax(1)
        return out

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        high = (self._select(1, i) - i).astype(np.uint64)
        return self._lows(i) | (high << np.uint64(8 * self.width) if self.width < 8 else np.uint64(0))

    def find(self, x: np.ndarray) -> np.ndarray:
        """The place of each value, or -1."""
        high = np.minimum(self._high(x), np.uint64(self.top + 1)).astype(np.int64)
        start = np.where(high > 0, self._select(0, np.maximum(high - 1, 0)) - high + 1, 0)
        stop = np.where(high <= self.top, self._select(0, np.minimum(high, max(self.top, 0))) - high, start)
        mask = np.uint64((1 << 8 * self.width) - 1)
        return search(self._lows, start, stop, x & mask)


def search(get, start: np.ndarray, stop: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The place of each ``x`` within its own sorted range [start, stop), or -1."""
    low, high = start.copy(), stop.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        less = get(middle) < x[open_]
        low[open_] = np.where(less, middle + 1, low[open_])
        high[open_] = np.where(less, high[open_], middle)
    inside = np.flatnonzero(low < stop)
    out = np.full(len(x), -1, np.int64)
    out[inside] = np.where(get(low[inside]) == x[inside], low[inside], -1)
    return out


def packed(successors: np.ndarray) -> np.ndarray:
    """Successors in as many bytes as they need."""
    return np.ascontiguousarray(successors.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : SUCCESSOR_BITS // 8])


def unpacked(raw: np.ndarray) -> np.ndarray:
    out = np.zeros((len(raw), 8), np.uint8)
    out[:, : SUCCESSOR_BITS // 8] = raw
    return out.view("<u8")[:, 0]


class Trie:
    """Counts of contexts, and absolute-discount probabilities of the words after them.

    ``contexts`` are distinct and ascending with their ``counts``;
    ``lengths`` says how many of ``successors`` (ascending within a context,
    with counts ``follows``) belong to each.
    """

    def __init__(self, contexts, counts, lengths, successors, follows):
        self.contexts = Monotone(contexts)
        self.counts = mapped(counts)
        self.pointers = Monotone(np.concatenate([[0], np.cumsum(lengths)]).astype(np.uint64))
        self.successors = mapped(packed(successors))
        total = np.repeat(counts, lengths)
        self.shares = mapped(quantised((follows - DISCOUNT) / np.maximum(total, 1)))
        self.backoffs = mapped(quantised(np.where(counts > 0, DISCOUNT * lengths / np.maximum(counts, 1), 1.0)))

    def look_up(self, contexts, lengths, successors):
        """For contexts: count and quantised back-off weight; for the successors asked of each: quantised share."""
        at = self.contexts.find(contexts)
        known = at >= 0
        place = np.where(known, at, 0)
        if not self.contexts.n:
            return np.zeros(len(at), np.int64), np.ones(len(at), np.uint16), np.zeros(len(successors), np.uint16)
        start = self.pointers[place].astype(np.int64)
        stop = np.where(known, self.pointers[place + 1].astype(np.int64), start)
        found = search(lambda i: unpacked(self.successors[i]), np.repeat(start, lengths), np.repeat(stop, lengths), successors)
        share = np.zeros(len(found), np.uint16)
        share[found >= 0] = self.shares[found[found >= 0]]
        return np.where(known, self.counts[place], 0), np.where(known, self.backoffs[place], 1).astype(np.uint16), share
