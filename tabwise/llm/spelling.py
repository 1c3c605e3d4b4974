"""Spelling variants of words: which words differ by one letter, and the form they probably stand for.

The shorter word of a pair gives two disjoint chunks, its halves; the longer
one gives its positional grams of the same length. One edit leaves one of the
chunks whole, at the same place or one further on, so only grams that begin
there are needed. A common chunk alone would bring very many words together.
The rule is therefore applied again to the half with the edit: one of its two
parts is whole as well. Pairs meet on both chunks at once and are verified.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.llm.common import saved

# Latin-1 letters with A-Z in lower case; every other byte ends a word.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
# Distinct words that a task counts before it passes them on.
COUNTED = 400_000


def words_of(text: str | None) -> list[bytes]:
    """The words of a whole text in Latin-1: runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, least_letters: int = 1) -> DataFrame:
    """(word, n): how often each word of ``least_letters`` or more occurs in the column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(words_of(text.as_py()))
                if len(found) > COUNTED:
                    yield counted(found)
                    found.clear()
        yield counted(found)

    def counted(found: Counter[bytes]) -> pa.RecordBatch:
        rows = [(w.decode("latin-1"), n) for w, n in found.items() if len(w) >= least_letters]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())],
                                          names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_pairs(words: DataFrame) -> DataFrame:
    """(a, n_a, b, n_b): every two of the distinct ``words`` that differ by one letter inserted, deleted or replaced.

    Words should have at least four letters, so that each part has one. Each
    pair is returned once, with the shorter word or else the smaller one as ``a``.
    """
    def parts(more: int) -> DataFrame:
        """Two whole chunks of each word, for a partner that is as long (0) or shorter by one (1)."""
        size = F.char_length("word") - more
        gaps = F.explode(F.array(*[F.struct(F.floor(size * i / 4).cast("int").alias("start"), F.floor(size * (i + 1) / 4).cast("int").alias("end"))
                                   for i in range(4)]))
        cut = words.select("word", "n", size.alias("size"), gaps.alias("gap"))
        before = F.substring("word", F.lit(1), F.col("gap.start"))
        after = F.substring("word", F.col("gap.end") + 1 + more, F.col("size"))
        return cut.select(F.xxhash64("size", "gap.start", before, after).alias("chunks"), "word", "n", F.lit(more == 1).alias("longer"))

    a = parts(0).select("chunks", F.col("word").alias("a"), F.col("n").alias("n_a"))
    b = parts(0).union(parts(1)).select("chunks", F.col("word").alias("b"), F.col("n").alias("n_b"), "longer")
    met = a.join(b, "chunks").where((F.col("longer") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
    return met.select("a", "n_a", "b", "n_b").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from each ``word`` ends. Forms must not lead back to a word.

    Each pass doubles the steps taken, so passes number the logarithm of the longest chain.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of the texts with its near words and the form it is a variant of.

    Words have ``least_letters`` or more and occur ``least_count`` times or
    more. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and
    ``form_n``. ``form`` is the most frequent near word (ties: the smaller
    one) if it occurs at least ``ratio`` times as often as the word, else
    null; ``root`` is the last form reached from the word, or the word.
    ``ratio`` must exceed 1. Only ``text`` is read. Null and empty texts have
    no words; repeated rows count again.
    """
    words = saved(word_counts(docs, least_letters).where(F.col("n") >= least_count), "words")
    pairs = near_pairs(words)
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("less"), F.col("b").alias("word")).alias("other")).union(
        pairs.select("b", F.struct((-F.col("n_a")).alias("less"), F.col("a").alias("word"))))
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("other").alias("most"))
    is_form = -F.col("most.less") >= ratio * F.col("n")
    named = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("most.word")).alias("form"), F.when(is_form, -F.col("most.less")).alias("form_n")), "forms")
    roots = last_forms(named.where("form IS NOT NULL"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
