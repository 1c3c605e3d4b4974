"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows built here.

All texts, credentials and pages below are made up for these tests.
"""

from __future__ import annotations

import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabwise.llm import jobs, scoring
from tabwise.llm.buckets import compare, components, grouped
from tabwise.llm.common import pieces
from tabwise.llm.credentials import find_secrets, masked, secret_spans
from tabwise.llm.extraction import Page, extract_text, site_noise
from tabwise.llm.language import fit_languages, identify
from tabwise.llm.mixing import mix
from tabwise.llm.near_texts import near_texts
from tabwise.llm.near_vectors import near_vectors
from tabwise.llm.neighbours import nearest
from tabwise.llm.packing import pack, pack_counts, sequences
from tabwise.llm.scoring import score_texts
from tabwise.llm.sharding import assign_shards, lookup_table
from tabwise.llm.tokens import WordEncoder, token_pieces
from tabwise.llm.trie import Monotone, Trie, quantised, restored

DOCS = "doc_id long, text string, lang string, source string, n_chars long, rank int, piece string, size double"


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, len(r[1] or ""), 1, "x", 0.5) for r in rows], DOCS)


def prose(rng, n, words="ab cd ef gh ij kl mn op qr st uv wx".split()):
    return " ".join(rng.choice(words) + rng.choice(words) for _ in range(n))


def test_word_ids_are_those_of_the_tokenizer():
    with open(jobs.tokenizer_file(), encoding="utf-8") as f:
        definition = f.read()
    encoder, whole = WordEncoder(definition), Tokenizer.from_str(definition)
    texts = ["Hello, world!  It's 2024.\n\tcan't STOP", "", " ", "Größe ÉTÉ ß µ ² ½ İ Σ", "a b c a\x1cb a\x0bb", "é 日本語 🙂",
             "<|endoftext|> x<|startoftext|>y", "x" * 5000, "''s 'll'd don't\r\nI'M"]
    for text in texts * 2:
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_packing_fills_sequences_without_gaps(spark):
    rng = random.Random(1)
    docs = documents(spark, [(i, prose(rng, rng.choice([0, 1, 3, 30, 60])), None, None) for i in range(200)] + [(None, None, None, None), (7, "ab", None, None), (7, "ab", None, None)])
    pieces = token_pieces(docs, jobs.tokenizer_file(), 64).persist()
    packed = pack(pieces, 64)
    rows = packed.collect()
    assert len(rows) == pieces.count()
    by = {}
    for r in rows:
        by.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(by) <= 1.05 * sum(r["length"] for r in rows) / 64 + 1
    whole = b"".join(bytes(r["ids"]) for r in sequences(packed).collect())
    assert Counter(np.frombuffer(whole, np.uint32).tolist()) == Counter(x for r in rows for x in np.frombuffer(r["ids"], np.uint32).tolist())
    assert pack(pieces.limit(0), 64).count() == 0


def test_packing_plan_places_every_piece():
    rng = random.Random(2)
    for _ in range(50):
        counts = {n: rng.randint(1, 9) for n in rng.sample(range(1, 101), 30)}
        found = Counter()
        for bins, fill in pack_counts(counts, 100):
            assert 0 < sum(n * k for n, k in fill) <= 100 and sum(k for n, k in fill if 3 * n > 100) <= 2
            for n, k in fill:
                found[n] += bins * k
        assert found == counts


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((600, 16)).astype(np.float32) * rng.uniform(0.1, 9, (600, 1)).astype(np.float32)
    x[10] = x[11]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (None, [1.0] * 16), (1020, [1.0, 2.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd + [(5, x[5].tolist())], "vec_id long, embedding array<float>")
    found = {}
    for r in nearest(rows, F.col("vec_id") % 20 == 0, 7).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 600, 20))
    for q, got in found.items():
        scores = (x[q].astype(float) * x.astype(float)).sum(1)
        want = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:7]
        assert [i for _, i, _ in sorted(got)] == [i for _, i in want]
        assert np.allclose([s for *_, s in sorted(got)], [-s for s, _ in want], rtol=1e-12)
    assert nearest(rows.limit(0), F.lit(True)).count() == 0


def test_mix_stays_near_its_targets(spark):
    rng = random.Random(4)
    docs = documents(spark, [(i, prose(rng, rng.randint(1, 40)), None, rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)] + [(9000, None, None, "a"), (9001, "", None, "b")])
    rows = mix(docs).collect()
    assert len(rows) == 3002 and all(0 <= r["copies"] <= 2 for r in rows)
    total = {}
    for r in rows:
        total.setdefault(r["source"], [r["target"], r["source_size"], 0])[2] += r["copies"] * r["size"]
    assert abs(sum(t for t, *_ in total.values()) - 1.5 * sum(s for _, s, _ in total.values())) < 1e-6
    for target, size, taken in total.values():
        assert target <= 2 * size and abs(taken - target) <= 0.02 * target + 40
    assert sorted(mix(docs.repartition(7)).select("doc_id", "copies").collect()) == sorted((r["doc_id"], r["copies"]) for r in rows)
    assert mix(docs.limit(0)).count() == 0


def test_shards_are_even_and_mostly_stay(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = lookup_table(names), lookup_table(names[:-1])
    sizes = Counter(before)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 9)
    assert moved < 0.3 * len(before)
    docs = documents(spark, [(i, "t", None, None) for i in range(2000)] + [(None, f"t{i}", None, None) for i in range(50)])
    placed = assign_shards(docs, names)
    assert placed.columns == [*docs.columns, "shard"] and placed.count() == 2050
    assert placed.where("doc_id is null").select("shard").distinct().count() > 3
    with pytest.raises(ValueError, match="distinct"):
        lookup_table(["a", "a"])


def test_near_texts_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [prose(rng, n) for n in (2, 4, 5, 9, 30, 80, 200, 400) for _ in range(6)]
    for text in list(texts):
        for _ in range(4):
            words = text.split()
            for _ in range(rng.randint(0, 1 + len(words) // 60)):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words).upper() if rng.random() < 0.3 else "\n".join(words))
    rows = [(i, t, None, None) for i, t in enumerate(texts)] + [(900, None, None, None), (901, " \t", None, None), (None, texts[0], None, None)]
    sets = {}
    for i, t, *_ in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets if i is not None}
    for _ in root:
        before = dict(root)
        for a in root:
            for b in root:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    found = {r["doc_id"]: r for r in near_texts(documents(spark, rows)).collect()}
    assert {i: r["component_id"] for i, r in found.items() if i is not None} == root
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert near_texts(documents(spark, rows).limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(10, 60)] + [(60, 59), (7, 7)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in (5, *range(10, 61))}


def test_large_buckets_are_grouped_as_if_all_pairs_were_compared(spark):
    rng = random.Random(11)
    kind = {i: rng.choice([0] * 12 + [1, 1, 2, 3]) for i in range(400)}
    alike = lambda a, b: kind[a] == kind[b] == 0 or (kind[a] > 0 and kind[b] > 0 and abs(a - b) < 9) or (a + b) % 397 == 0
    buckets = {0: list(range(300)), 1: list(range(250, 400)), 2: [7, 390], 3: [8]}

    def work(rows, pairs):
        ids = rows["id"].to_pylist()
        found = [(ids[i], ids[j]) for a, b in pairs for i, j in zip(a.tolist(), b.tolist(), strict=True) if alike(ids[i], ids[j])]
        return pa.table([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    links = [(a, b) for ids in buckets.values() for a in ids for b in ids if a < b and alike(a, b)]
    want = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    members = spark.createDataFrame([(b, i) for b, ids in buckets.items() for i in ids], "bucket long, id long")
    found = grouped(members, lambda rows: compare(rows, work, "a long, b long"), chunk=16).collect()
    assert dict(found) == want and len(found) == len(want)


def test_near_vectors_count_every_link(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((40, 32))
    x = np.concatenate([base, base[rng.integers(0, 5, 300)] + rng.normal(0, 0.05, (300, 32)), base[:3], base[:3] * 4])
    label = [None if i % 50 == 49 else i % 2 for i in range(len(x))]
    odd = [(5000, None, 1), (5001, [0.0] * 32, 1), (5002, [float("inf")] * 32, 1), (5003, [1.0, 2.0], 1)]
    rows = spark.createDataFrame([(i, v.tolist(), g) for i, (v, g) in enumerate(zip(x, label, strict=True))] + odd, "vec_id long, embedding array<double>, label int")
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    same = np.array([[a == b and a is not None for b in label] for a in label])
    linked = (u @ u.T >= 0.98) & same & ~np.eye(len(x), dtype=bool)
    found = {r["vec_id"]: r for r in near_vectors(rows).collect()}
    assert len(found) == len(x) + 4
    assert sum(found[i]["n_links"] for i in range(len(x))) >= 0.995 * linked.sum() > 1000
    assert all(found[i]["n_links"] <= linked[i].sum() for i in range(len(x)))
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i in range(5000, 5004))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(7)
    words = {"xx": "the and of ing tion with".split(), "yy": "der und ein ich keit für".split()}
    rows = [(i, prose(rng, rng.randint(3, 60), words[g]), g, None) for i in range(600) for g in [rng.choice(["xx", "yy"])]]
    model = fit_languages(documents(spark, rows), F.col("doc_id") % 3 != 0, per_language=100)
    new = documents(spark, [r for r in rows if r[0] % 3 == 0] + [(9000, None, None, None), (9001, "12 !?", "xx", None), (9002, "ж щ ю " * 50, None, None)])
    found = {r["doc_id"]: r for r in identify(new, model).collect()}
    assert np.mean([found[i]["lang_pred"] == g for i, _, g, _ in rows if i % 3 == 0]) > 0.98
    assert all(found[i]["lang_accepted"] for i, *_ in rows if i % 3 == 0)
    assert [(found[i]["lang_pred"], found[i]["lang_accepted"]) for i in (9000, 9001)] == [("und", False)] * 2
    assert not found[9002]["lang_accepted"]
    assert identify(new, fit_languages(new.limit(0), F.lit(True))).where("lang_pred <> 'und'").count() == 0


def test_long_texts_of_an_unknown_language_go_and_short_ones_of_a_known_stay(spark):
    rng = random.Random(13)
    words = {"xx": "the and of ing tion with".split(), "yy": "der und ein ich keit für".split()}
    rows = [(i, prose(rng, rng.randint(20, 200), words[g]), g, None) for i in range(300) for g in ["xx", "yy"][i % 2 :][:1]]
    rows += [(400 + i, t, "xx", None) for i, t in enumerate(["of", "the", "qzj", "with"])]
    model = fit_languages(documents(spark, rows), F.lit(True))
    unknown = [prose(rng, 300, "wo zai shi jiu tion lo kan mu per ga hin".split()) for _ in range(5)]
    new = [(i, t, None, None) for i, t in enumerate([*unknown, "the", "with", "ofthe and", rows[0][1], rows[1][1]])]
    found = {r["doc_id"]: r["lang_accepted"] for r in identify(documents(spark, new), model).collect()}
    assert [found[i] for i in range(10)] == [False] * 5 + [True] * 5


def test_article_text_without_the_rest():
    page = ("<html><head><title>T</title><style>p{}</style></head><body><header>Top</header><nav><a>Menu</a></nav><div class='cookie-notice'>Accept</div>"
            "<article><header><h1>A &amp;  B</h1></header><p>One <b>two</b><br>three<p>Four&nbsp;5</p><form>Mail</form><script>x='</p>'</script>"
            "<div class='comments'><p>Nice</p></div></article><aside>More</aside><footer>&copy;")
    assert Page(page).article() == ["A & B", "One two three", "Four 5"]
    assert Page("<div>a<div>b</div>c</div><!-- d").article()[:3] == ["a", "b", "c"]


def test_class_names_do_not_decide_alone():
    text = "Main text of some length. " * 5
    article = lambda html: Page(html).article()
    assert article(f"<div class='content no-sidebar'><p>{text}</div><div class=ad>Buy</div>") == [text.strip()]
    assert article(f"<article class='post comments-open has-share'><p>{text}</article>") == [text.strip()]
    assert text.strip() in article(f"<div class='story'><p>{text}</div><article class=teaser>Read on</article>")
    assert article(f"<div class='with-comments'><p>{text}<ul class='comment-list'><li>Nice</ul></div><div id=siteFooter>Us</div>") == [text.strip()]
    # An advert that is longer than the marked article.
    assert article(f"<div class=ad>{text}</div><article>Short</article>") == ["Short"]


def test_deeply_nested_pages_take_linear_time():
    begun = time.process_time()
    for html in ("<div>a" * 50_000, "<div>" * 50_000 + "</i>" * 50_000, "<span>" * 50_000 + "<p>b</p>" * 5000):
        page = Page(html)
        page.article()
        page.branches()
    assert time.process_time() - begun < 20


def test_branches_repeated_on_a_site_go(spark):
    page = "<body><div class=top>Welcome to our site</div><div class=story><p>Story {0}</p><p>More of {0}</p></div></body>"
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(12)] + [(20, "https://b.example/", page.format(20)), (21, None, None), (22, "x", "")]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3\nMore of 3"
    assert found[20] == "Welcome to our site\nStory 20\nMore of 20"
    assert found[21] == found[22] == ""


def test_text_of_copied_articles_stays(spark):
    page = "<body><div class=top>Welcome to our site</div><div class=story><p>Story {0}</p>{1}</div></body>"
    rows = [(i, f"https://a.example/{i}", page.format(i, "<ul><li>Own list</ul>" if i == 11 else "")) for i in range(12)]
    rows += [(i, f"https://a.example/{i}", rows[11][2]) for i in range(20, 40)]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3"
    assert {found[i] for i in (11, *range(20, 40))} == {"Story 11\nOwn list"}


def test_nodes_of_a_site_are_not_gathered_in_one_window(spark):
    pages = spark.createDataFrame([("a.example", f"<body><div>Top</div><p id=p{i}>Text {i}</p></body>") for i in range(9)], "host string, html string")
    noise = site_noise(pages)
    top = Page("<body><div>Top</div></body>").style[-1] - (1 << 63)
    assert [tuple(r) for r in noise.collect()] == [("a.example", [top])]
    assert "Window" not in noise._jdf.queryExecution().toString()


def test_credentials_by_form_and_by_name(spark):
    key = "AKIA" + "Q" * 16
    text = f'é password="abcdef" token: ab {key} {"0f" * 12}'
    assert secret_spans(text) == [("assign", 2, 18), ("access", 30, 50), ("hex", 51, 75)]
    code = 'part = "Zx81kk-Qp77"\nretries = "Zx99kk-Qp00"\ndb_credentials = part + "tail"\nprivateKey: \'Ab3$Ab3$Ab3$xy\'\nurl = http://a.b/c\napi_secret_name = "changeme-Abc123"'
    found = {code[a:b] for kind, a, b in secret_spans(code) if kind == "literal"}
    assert found == {"Zx81kk-Qp77", "Ab3$Ab3$Ab3$xy"}
    assert masked(text, secret_spans(text), "*") == "é *\" token: ab * *"
    rows = documents(spark, [(1, text, None, None), (2, None, None, None), (3, "", None, None), (4, "x" * 300_000, None, None)])
    found = {r["doc_id"]: r for r in find_secrets(rows, mask="*").collect()}
    assert [len(found[i]["secrets"]) for i in (1, 2, 3, 4)] == [3, 0, 0, 0] and found[2]["text"] is None


def test_credentials_are_followed_through_any_number_of_assignments():
    # The credential is made up for this test.
    steps = "".join(f'k = k + "-{i}"\n' for i in range(20_000))
    code = f'k = "Zx81kk-Qp77"\n{steps}note_key = k\ndb_password_value = k\n'
    assert "Zx81kk-Qp77" in {code[a:b] for _, a, b in secret_spans(code)}


@pytest.mark.parametrize("block_bytes", [100, 1 << 20])
def test_scores_of_a_small_corpus(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(scoring, "BLOCK_BYTES", block_bytes)
    rng = random.Random(8)
    rows = [(i, prose(rng, rng.randint(0, 30)), None, None) for i in range(300)] + [(500, None, None, None), (501, "never seen", None, None), (3, "AB cd", None, None)]
    held = lambda i: i % 10 == 0 or i > 400
    words = [(i, (t or "").lower().split() + [None]) for i, t, *_ in rows]
    counts = Counter(w for i, ws in words if not held(i) for w in ws)
    n, v = sum(counts.values()), len(counts)
    found = score_texts(documents(spark, rows), (F.col("doc_id") % 10 == 0) | (F.col("doc_id") > 400)).collect()
    key = lambda i, size, base: (i, size, round(base, 6))
    want = sorted(key(i, len(ws), sum(np.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws)) for i, ws in words)
    assert sorted(key(r["doc_id"], r["n_tokens"], r["base_score"]) for r in found) == want
    assert all(r["train_tokens"] == n and r["score"] < 0 for r in found)
    assert {r["doc_id"]: r["n_known"] for r in found}[501] == 1


def test_successors_of_a_frequent_word_are_split_over_shards(spark, monkeypatch):
    monkeypatch.setattr(scoring, "BLOCK_BYTES", 4000)
    tables = []
    monkeypatch.setattr(scoring, "saved", lambda df, name: tables.append(df.persist()) or tables[-1])
    rng = random.Random(12)
    rows = [(i, " ".join(f"the w{rng.randrange(300)}" for _ in range(40)), None, None) for i in range(300)]
    found = {r["doc_id"]: r["score"] for r in score_texts(documents(spark, rows), F.col("doc_id") % 10 == 0).collect()}
    asked = [r["n"] for r in tables[0].groupBy("shard").agg(F.sum(F.octet_length("shares")).alias("n")).collect()]
    assert max(asked) < 0.15 * sum(asked)
    single, double, after = Counter(), Counter(), Counter()
    words = {i: [None, *t.split(), None] for i, t, *_ in rows}
    for i, ws in words.items():
        if i % 10:
            single.update(ws[1:])
            double.update(zip(ws, ws[1:], strict=False))
    after.update(a for a, _ in double)
    n = sum(single.values()) + 0.1 * (len(single) + 1)
    p = lambda a, b: max(double[a, b] - 0.75, 0) / single[a] + 0.75 * after[a] / single[a] * (single[b] + 0.1) / n
    for i, ws in words.items():
        want = sum(np.log10(min(1, p(a, b))) for a, b in zip(ws, ws[1:], strict=False))
        assert abs(found[i] - want) < 0.016 * len(ws)


def test_trie_answers_as_a_dictionary_does():
    rng = np.random.default_rng(9)
    values = np.unique(rng.integers(0, 1 << 63, 5000).astype(np.uint64) * np.uint64(2))
    level = Monotone(values)
    assert (level[np.arange(len(values))] == values).all()
    assert (level.find(values) == np.arange(len(values))).all() and (level.find(values + np.uint64(1)) == -1).all()
    contexts = np.array([3, 9, 1 << 60], np.uint64)
    trie = Trie(contexts, np.array([4, 0, 2]), np.array([2, 0, 1]), np.array([5, 8, 5], np.uint64), np.array([3, 1, 2]))
    count, backoff, share = trie.look_up(np.array([3, 4, 1 << 60], np.uint64), np.array([2, 1, 1]), np.array([5, 6, 5, 5], np.uint64))
    assert count.tolist() == [4, 0, 2]
    assert np.allclose(restored(share), [2.25 / 4, 0, 0, 1.25 / 2], rtol=0.04) and np.allclose(restored(backoff), [1.5 / 4, 1, 0.75 / 2], rtol=0.04)


def test_small_shares_keep_their_size():
    shares = 0.25 / np.array([1e3, 1e8, 1e10, 1e14])
    assert np.allclose(restored(quantised(shares)) / shares, 1, rtol=0.04)


def test_pipeline_over_odd_rows(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(10)
    long = prose(rng, 6000)
    rows = [(i, prose(rng, 40), "xx", "ab"[i % 2]) for i in range(60)] + [(100, None, "xx", None), (101, "", None, "a"), (102, long, "xx", None), (103, long, None, "a"), (None, prose(rng, 50), None, None)]
    documents(spark, rows).write.parquet(os.fspath(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(os.fspath(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, os.fspath(tmp_path))
        assert after.dtypes == docs.dtypes, name
    packed = corpus_pipeline.run(spark, os.fspath(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} <= {*range(60), 102, None} and len(packed) > 60
    documents(spark, rows).limit(0).write.parquet(os.fspath(tmp_path / "empty" / "documents.parquet"))
    assert corpus_pipeline.run(spark, os.fspath(tmp_path / "empty")).count() == 0


def test_neighbours_among_many_equal_vectors(spark):
    rng = np.random.default_rng(31)
    x = rng.integers(-3, 4, (900, 8)).astype(np.float32) + np.float32(0.5)
    x[::2] = x[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = sorted((r["query_id"], r["rank"], r["vec_id"]) for r in nearest(rows, F.col("vec_id") % 15 == 0, 6).collect())
    scores = x.astype(float) @ x.astype(float).T
    assert got == [(q, rank, i) for q in range(0, 900, 15)
                   for rank, i in enumerate(sorted((i for i in range(900) if i != q), key=lambda i: (-scores[q, i], i))[:6], 1)]


def test_pieces_keep_all_rows_in_order():
    batch = pa.RecordBatch.from_arrays([pa.array(["x" * n for n in (5, 0, 3000, 7, 9, 20)])], names=["text"])
    found = list(pieces([batch, batch.slice(0, 0)], 64))
    assert pa.Table.from_batches(found).column(0).to_pylist() == batch.column(0).to_pylist() and len(found) >= 4


def test_pipeline_keeps_columns_that_operators_would_name(spark):
    from corpus_pipeline import known_language, masked_secrets

    rng = random.Random(32)
    rows = [(i, prose(rng, 40) + " password = abc123xyz", "xx", "own", i) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, secrets string, lang_pred int")
    for stage in (known_language, masked_secrets):
        after = stage(spark, docs, "")
        assert after.dtypes == docs.dtypes
        assert sorted(map(tuple, after.select("doc_id", "secrets", "lang_pred").collect())) == [(i, "own", i) for i in range(20)]
