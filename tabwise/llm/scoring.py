"""Scoring texts with a bigram language model that is spread over the cluster.

The model of a large corpus fits no single machine, so it is split by context
into shards, and documents are gathered into blocks. Each block sends every
shard the distinct word pairs it needs, with its own training counts. A shard
adds the counts up into a trie and answers each block with counts and
quantised probabilities, from which the block scores its texts. Blocks ask
only shards that hold pairs of theirs, so there are never more questions than
pairs in the blocks.

Every block has many successors of a frequent context such as "the". These
are split over several shards by successor. Each shard answers relative to its
own part, and the parts' sums, a small table, give the context's total and its
number of successors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwise.llm.common import saved
from tabwise.llm.trie import DISCOUNT, SUCCESSOR_BITS, Trie, packed, restored, unpacked
from tabwise.llm.words import WordNumbers

# The end of a text, which is also the context of its first word. No word is a blank.
END = np.uint64(WordNumbers()[b" "])
SUCCESSOR = np.uint64((1 << SUCCESSOR_BITS) - 1)
# Bytes of text in a block; a worker needs about ten times as much memory.
BLOCK_BYTES = 16 << 20
ADDED = 0.1
# Blocks from which the frequent contexts are told. They decide only where pairs are counted, not the counts.
LOOKED_AT = 2

_numbers = WordNumbers()


class _Pairs:
    """The tokens of a block of texts, and its distinct contexts and word pairs in ascending order."""

    def __init__(self, texts: list[str | None], train: np.ndarray):
        words = [_numbers.of(t or "") for t in texts]
        self.sizes = np.array([len(w) + 1 for w in words])
        ends = np.cumsum(self.sizes)
        tokens = np.empty(ends[-1], np.uint64)
        for w, stop in zip(words, ends.tolist(), strict=True):
            tokens[stop - 1 - len(w) : stop - 1] = w
            tokens[stop - 1] = END
        del words
        self.vocabulary, self.word = np.unique(tokens, return_inverse=True)
        context = np.roll(self.word, 1)
        train = np.repeat(train, self.sizes)
        self.key = context.astype(np.uint64) << np.uint64(SUCCESSOR_BITS) | tokens & SUCCESSOR
        found, times = np.unique(self.key << np.uint64(1) | train.astype(np.uint64), return_counts=True)
        first = np.flatnonzero(np.diff(found >> np.uint64(1), prepend=np.uint64(1 << 63)))
        self.pairs = found[first] >> np.uint64(1)
        self.follows = np.add.reduceat(times * (found & np.uint64(1)).astype(np.int64), first)
        self.lengths = np.bincount((self.pairs >> np.uint64(SUCCESSOR_BITS)).astype(np.int64), minlength=len(self.vocabulary))


class _Questions:
    """The word pairs of a block in order of shard, context and successor, with a group for each shard and context.

    ``wide`` holds the split contexts in ascending order and ``parts`` over how many shards each is split.
    """

    def __init__(self, pairs: _Pairs, shards: int, wide: np.ndarray, parts: np.ndarray):
        context = (pairs.pairs >> np.uint64(SUCCESSOR_BITS)).astype(np.int64)
        shard = ((pairs.vocabulary >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)[context]
        _, words, places = np.intersect1d(pairs.vocabulary, wide, assume_unique=True, return_indices=True)
        among = np.ones(len(pairs.vocabulary), np.uint64)
        among[words] = parts[places]
        split = np.flatnonzero(among[context] > 1)
        part = (pairs.pairs[split] & SUCCESSOR) * among[context[split]] >> np.uint64(SUCCESSOR_BITS)
        shard[split] = (shard[split] + part.astype(np.int64)) % shards
        self.order = np.argsort(shard, kind="stable")
        shard, context = shard[self.order], context[self.order]
        self.first = np.flatnonzero((np.diff(shard, prepend=-1) != 0) | (np.diff(context, prepend=-1) != 0))
        self.lengths = np.diff(self.first, append=len(shard))
        self.shard, self.context = shard[self.first], context[self.first]

    def slices(self) -> list[tuple[int, slice, slice]]:
        """Each shard that is asked, and which groups and pairs it is asked for."""
        found, first = np.unique(self.shard, return_index=True)
        cut = [*first.tolist(), len(self.shard)]
        at = np.append(self.first, len(self.order))[cut].tolist()
        return [(shard, slice(*cut[i : i + 2]), slice(*at[i : i + 2])) for i, shard in enumerate(found.tolist())]


def _batch(rows: list[tuple], names: str, types: list[pa.DataType]) -> pa.Table:
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names.split())


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores every whole text: ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Words have A-Z in lower case and are followed by one end token. The
    texts where ``held_out`` is false train the model. ``base_score`` is the
    log10 probability by word counts with 0.1 added to each, ``score`` that
    of the bigram model: discounted pair counts, backed off to the same word
    probabilities. A null text counts as empty. Returns one row per row of
    ``docs``, with ``doc_id`` and ``held_out``.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = shards = 1 + size // BLOCK_BYTES
    placed = docs.select("doc_id", "text", held_out.alias("held_out"),
                         F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    dealt = placed.groupBy("block")

    def widest(table: pa.Table) -> pa.Table:
        pairs = _Pairs(table["text"].to_pylist(), ~table["held_out"].to_numpy())
        parts = np.ceil(pairs.lengths / len(pairs.pairs) * shards).astype(np.int64)
        return pa.table({"context": pairs.vocabulary[parts > 1].view(np.int64), "parts": parts[parts > 1]})

    found = placed.where(F.col("block") < LOOKED_AT).groupBy("block").applyInArrow(
        widest, "context long, parts long").groupBy("context").agg(F.max("parts")).collect() if shards > 1 else []
    wide, parts = np.array(found, np.int64).reshape(-1, 2).T.astype(np.uint64)
    wide, parts = wide[np.argsort(wide)], parts[np.argsort(wide)]

    def ask(table: pa.Table) -> pa.Table:
        pairs = _Pairs(table["text"].to_pylist(), ~table["held_out"].to_numpy())
        asked = _Questions(pairs, shards, wide, parts)
        contexts, follows = pairs.vocabulary[asked.context], pairs.follows[asked.order]
        # A context is followed by something each time it is seen.
        counts, lengths = np.add.reduceat(follows, asked.first).astype(np.uint32), asked.lengths.astype(np.uint32)
        successors, follows = packed(pairs.pairs[asked.order] & SUCCESSOR), follows.astype(np.uint32)
        rows = [(i, table["block"][0].as_py(), contexts[c].tobytes(), counts[c].tobytes(), lengths[c].tobytes(),
                 successors[p].tobytes(), follows[p].tobytes()) for i, c, p in asked.slices()]
        return _batch(rows, "shard block contexts counts lengths successors follows", [pa.int64()] * 2 + [pa.binary()] * 5)

    def answer(table: pa.Table) -> pa.Table:
        read = lambda name, kind: [np.frombuffer(x, kind) for x in table[name].to_pylist()]
        contexts, lengths = read("contexts", np.uint64), [x.astype(np.int64) for x in read("lengths", np.uint32)]
        successors = [unpacked(x.reshape(-1, SUCCESSOR_BITS // 8)) for x in read("successors", np.uint8)]
        known, place = np.unique(np.concatenate(contexts), return_inverse=True)
        counts = np.bincount(place, np.concatenate(read("counts", np.uint32)), len(known)).astype(np.int64)
        follows = np.concatenate(read("follows", np.uint32))
        seen = follows > 0
        key = (np.repeat(place.astype(np.uint64), np.concatenate(lengths)) << np.uint64(SUCCESSOR_BITS) | np.concatenate(successors))[seen]
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.diff(key, prepend=np.uint64((1 << 64) - 1)))
        follows = np.add.reduceat(follows[seen][order].astype(np.int64), first) if len(key) else np.zeros(0, np.int64)
        key = key[first]
        different = np.bincount((key >> np.uint64(SUCCESSOR_BITS)).astype(np.int64), minlength=len(known))
        trie = Trie(known, counts, different, key & SUCCESSOR, follows)
        del key, order, seen, follows, place
        # The shard's totals stand in the first of its answers, so that they add up over all.
        split = np.isin(known, wide)
        sums = [dict(zip(("context", "count", "successors"), x, strict=True))
                for x in zip(known[split].view(np.int64).tolist(), counts[split].tolist(), different[split].tolist(), strict=True)]
        totals = [(int(counts.sum()), int((counts[~split] > 0).sum()), sums)] + [(0, 0, [])] * (len(contexts) - 1)
        rows = [(block, table["shard"][0].as_py(), *sums, *(a.tobytes() for a in trie.look_up(c, n, s)))
                for block, sums, c, n, s in zip(table["block"].to_pylist(), totals, contexts, lengths, successors, strict=True)]
        return _batch(rows, "block shard total distinct parts counts backoffs shares", [pa.int64()] * 4 + [
            pa.list_(pa.struct([(n, pa.int64()) for n in ("context", "count", "successors")]))] + [pa.binary()] * 3)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        held = texts["held_out"].to_numpy()
        pairs = _Pairs(texts["text"].to_pylist(), ~held)
        answers = answers.sort_by("shard")
        whole = lambda name, kind: np.frombuffer(b"".join(answers[name].to_pylist()), kind)
        asked = _Questions(pairs, shards, wide, parts)
        in_part = whole("counts", np.int64)
        counts, backoff = np.zeros(len(pairs.vocabulary), np.int64), np.zeros(len(pairs.vocabulary))
        counts[asked.context], backoff[asked.context] = in_part, restored(whole("backoffs", np.uint16))
        _, words, places = np.intersect1d(pairs.vocabulary, summed, assume_unique=True, return_indices=True)
        counts[words] = seen[places]
        backoff[words] = np.where(seen[places] > 0, DISCOUNT * different[places] / np.maximum(seen[places], 1), 1.0)
        single = (counts + ADDED) / (total + ADDED * (distinct + 1))
        share = np.empty(len(pairs.pairs))
        share[asked.order] = restored(whole("shares", np.uint16)) * np.repeat(in_part / np.maximum(counts[asked.context], 1), asked.lengths)
        share = share[np.searchsorted(pairs.pairs, pairs.key)]
        backoff = backoff[(pairs.key >> np.uint64(SUCCESSOR_BITS)).astype(np.int64)]
        starts = np.cumsum(pairs.sizes) - pairs.sizes
        by_text = lambda x: np.add.reduceat(x, starts)
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": pairs.sizes.astype(np.int64),
            "n_known": by_text((counts > 0)[pairs.word].astype(np.int64)), "train_tokens": np.full(len(held), total, np.int64),
            "base_score": by_text(np.log10(single)[pairs.word]),
            "score": by_text(np.log10(np.minimum(share + backoff * single[pairs.word], 1.0)))})

    binaries = lambda names: ", ".join(f"{n} binary" for n in names.split())
    asked = dealt.applyInArrow(ask, "shard long, block long, " + binaries("contexts counts lengths successors follows"))
    answered = saved(asked.groupBy("shard").applyInArrow(
        answer, "block long, shard long, total long, distinct long, "
        "parts array<struct<context: long, count: long, successors: long>>, " + binaries("counts backoffs shares")), "answers")
    total, distinct = (n or 0 for n in answered.agg(F.sum("total"), F.sum("distinct")).first())
    sums = answered.select(F.explode("parts").alias("p")).groupBy("p.context").agg(F.sum("p.count"), F.sum("p.successors")).collect()
    summed, seen, different = np.array(sums, np.int64).reshape(-1, 3).T
    summed = summed.astype(np.uint64)
    distinct += int((seen > 0).sum())
    return dealt.cogroup(answered.drop("total", "distinct", "parts").groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
