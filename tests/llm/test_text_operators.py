"""Spelling variants, ranked search and text quality, on rows built here.

All texts below are made up for these tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwise.llm import ranking
from tabwise.llm.ranking import search_documents
from tabwise.llm.spelling import last_forms, near_pairs, spelling_variants
from tabwise.llm.text_quality import fit_quality, rate_texts

# Further columns carry names that the operators use themselves.
DOCS = "doc_id long, text string, word string, n int, terms string, m double, rank int, quality_score string"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, "y", 0.5, 3, "z") for r in rows], DOCS)


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    return any(a[:i] + a[i + (len(a) == len(b)):] == b[:i] + b[i + 1:] for i in range(len(b)))


def test_near_pairs_are_all_words_one_letter_apart(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(4, 9))) for _ in range(700)}
    rows = spark.createDataFrame([(w, i) for i, w in enumerate(sorted(words))], "word string, n long")
    found = near_pairs(rows).collect()
    got = {frozenset((r["a"], r["b"])) for r in found}
    assert len(got) == len(found)
    assert got == {frozenset((a, b)) for a in words for b in words if a < b and one_apart(a, b)}


def test_variants_of_words_in_odd_texts(spark):
    text = "Possible " * 200 + "possibel possibe possibe Posible posible, posibl posibl possible-posible " + "Übermaß übermaß中übermaß Straßen1straßen short short"
    docs = documents(spark, [(1, text), (None, "possibe"), (2, None), (3, ""), (3, "")])
    got = {r["word"]: r for r in spelling_variants(docs).collect()}
    assert {w: r["n"] for w, r in got.items()} == {"possible": 201, "possibe": 3, "posible": 3, "übermaß": 2, "straßen": 2}
    # The capital umlaut is not folded, so that word occurs once and is no word here.
    assert got["possibe"]["form"] == got["posible"]["root"] == "possible" and got["posible"]["form_n"] == 201
    assert got["possible"]["n_near"] == 2 and got["possible"]["form"] is None and got["possible"]["root"] == "possible"
    assert got["straßen"]["n_near"] == 0
    assert spelling_variants(docs.limit(0)).count() == 0


def test_roots_are_where_chains_end(spark):
    chain = [(f"w{i:02d}", f"w{i + 1:02d}") for i in range(20)] + [("x", "w05")]
    roots = {r["word"]: r["root"] for r in last_forms(spark.createDataFrame(chain, "word string, form string")).collect()}
    assert roots == {w: "w20" for w, _ in chain}


def brute_force_search(docs, items, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [(i, Counter(term.findall((t or "").translate(ASCII_LOWER)))) for i, t in docs if i is not None]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    n_docs, n_all = len(held), sum(n for *_, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    rows = []
    for item, text in items:
        found = []
        for i, c, n in held:
            m = 75 + 25 * n * n_docs // n_all
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in term.findall((text or "").translate(ASCII_LOWER)) if t in c)
            found += [(-score, i)] * (score > 0)
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("block_chars", [10**6, 300])
def test_search_equals_brute_force(spark, monkeypatch, block_chars):
    rng = random.Random(6)
    vocabulary = [a + b for a in "aézK7" for b in ["", "b", "B", "中", "xy"]]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    text = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    docs = [(i, text(rng.choice([1, 5, 40, 200]))) for i in range(900)]
    # A large group of equal texts, a very long one, and rows without text or id.
    docs += [(i, docs[3][1]) for i in range(1000, 1400)] + [(2000, text(60_000)), (2001, None), (2002, ""), (2003, " .,\n"), (None, text(9))]
    items = [(i, text(rng.randint(1, 30))) for i in range(40)] + [(50, None), (51, "nothing like it"), (52, "zb"), (53, "-")]
    monkeypatch.setattr(ranking, "BLOCK_CHARS", block_chars)
    asked = spark.createDataFrame([*items, items[0], (None, "a")], "item_id long, text string")
    got = search_documents(documents(spark, docs).repartition(3), asked, 7)
    assert sorted(map(tuple, got.collect())) == brute_force_search(docs, items, 7)
    assert search_documents(documents(spark, docs).limit(0), asked).count() == 0
    assert search_documents(documents(spark, docs), asked.limit(0)).count() == 0


def test_quality_of_held_out_texts(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefghi") for _ in range(rng.randint(2, 8)))
    prose = lambda: ". ".join(" ".join(word() for _ in range(9)).capitalize() for _ in range(rng.randint(1, 20)))
    junk = [lambda: " | ".join(word() for _ in range(60)), lambda: " ".join(word().upper() + "!!" for _ in range(60)), lambda: " ".join([word()] * 70)]
    rows = [(i, prose() if i % 3 else rng.choice(junk)()) for i in range(600)]
    docs = documents(spark, [*rows, (700, None), (701, ""), (702, "x" * 3_000_000), (None, "some words"), (5, rows[5][1])])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(5, 1), (6, None), (None, 1), (9999, 0)], "doc_id long, label int")
    model = fit_quality(docs, labels, F.col("doc_id") % 5 != 0, examples=300)
    assert 200 < len(model.labels) < 400
    rated = rate_texts(docs, model)
    assert rated.columns == docs.columns
    found = rated.select("doc_id", "quality_score").collect()
    assert len(found) == 605 and all(0 <= r["quality_score"] <= 1 for r in found)
    held_out = [(r["quality_score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in found if r["doc_id"] is not None and r["doc_id"] < 600 and r["doc_id"] % 5 == 0]
    assert np.mean(held_out) >= 0.97
    assert {round(r["quality_score"], 6) for r in found if r["doc_id"] in (700, 701)} == {round(model.labels.mean(), 6)}
    nothing = fit_quality(docs, labels.limit(0), F.lit(True))
    assert {r["quality_score"] for r in rate_texts(docs, nothing).collect()} == {0.5}
    assert rate_texts(docs.limit(0), model).count() == 0
