"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tabwise.llm.common import pieces

# Words remembered by a worker before it starts afresh (about 200 bytes each).
REMEMBERED = 200_000

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def _byte_of_char() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes blank-separated words with a byte-pair vocabulary that marks word ends.

    White space always separates tokens in such a vocabulary, so the ids of a
    text are those of its words in turn. Words of Latin-1 characters go
    through a merge table built from the vocabulary, with a blank standing
    for the word-end mark; all others go through the tokenizer itself.
    """

    def __init__(self, definition: str):
        self.definition = definition
        model = json.loads(definition)["model"]
        chars, end = _byte_of_char(), model["end_of_word_suffix"]
        ranks = {bytes([b]): b for b in range(256)}
        self.ids = np.zeros(512 + len(model["merges"]), np.uint32)
        for char, b in chars.items():
            self.ids[b] = model["vocab"][char]
            if b != 32:
                self.ids[len(ranks)] = model["vocab"][char + end]
                ranks[bytes([b, 32])] = len(ranks)
        for pair in model["merges"]:
            token = "".join(pair if isinstance(pair, list) else pair.split(" "))
            last = token.endswith(end)
            raw = bytes(chars[c] for c in (token[: -len(end)] if last else token)) + b" " * last
            self.ids[len(ranks)] = model["vocab"][token]
            ranks[raw] = len(ranks)
        self.merger = tiktoken.Encoding("words", pat_str=r"\n|[^ \n]+ ", mergeable_ranks=ranks, special_tokens={})
        self.parts = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
        self.known: dict[str, bytes] = {"": b""}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """Takes much memory, so it is made for the first word that needs it."""
        return Tokenizer.from_str(self.definition)

    def learn(self, words: list[str]) -> None:
        plain = [w for w in words if w and max(w) <= "\xff" and "<|" not in w and len(w.split()) == 1]
        lines = "".join(" ".join([*self.parts.findall(w.lower()), "\n"]) for w in plain)
        merged = np.array(self.merger.encode_ordinary(lines), np.int64)
        ends = np.flatnonzero(merged == 10)
        ids, start = self.ids[merged], 0
        for word, stop in zip(plain, ends.tolist(), strict=True):
            self.known[word] = ids[start:stop].tobytes()
            start = stop + 1
        other = [w for w in set(words).difference(plain) if w]
        for word, found in zip(other, self.tokenizer.encode_batch(other, add_special_tokens=False) if other else [], strict=True):
            self.known[word] = np.array(found.ids, np.uint32).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        words = text.replace("\n", " ").split(" ")
        missing = set(words).difference(self.known)
        if missing:
            if len(self.known) > REMEMBERED:
                self.known = {"": b""}
                missing = set(words)
            self.learn(list(missing))
        return b"".join(map(self.known.__getitem__, words))


_encoders: dict[int, WordEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """The token ids of every document, closed by ``end_id`` and cut into pieces of ``capacity``.

    Only documents longer than ``capacity`` are cut. A null or empty text has
    the end id alone. Repeated rows give repeated pieces; a null ``doc_id``
    is kept. ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    key = hash(definition)
    closing = np.array([end_id], np.uint32).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _encoders:
            _encoders[key] = WordEncoder(definition)
        encoder = _encoders[key]
        for batch in pieces(batches, 1 << 20):
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    ids = encoder.encode(text.as_py() or "") + closing
                    rows += [(doc_id, i // capacity, i, min(capacity, len(ids) // 4 - i), ids[4 * i : 4 * (i + capacity)])
                             for i in range(0, len(ids) // 4, capacity)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)
