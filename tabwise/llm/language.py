"""Language identification by the nearest of several centroids per language.

A text is a TF-IDF vector of letter trigrams of length one. The training
texts of each language are clustered, because prose, lists and headlines of
one language differ; a text gets the language of the centroid with the
largest cosine. Texts much farther from it than training texts with about as
many different trigrams are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwise.llm.common import pieces, saved

BUCKETS = 1 << 13
LETTER = regex.compile(r"\p{L}")
# ASCII letters in lower case and all other bytes from 128 on stay, the rest is a gap between words.
FOLD = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
# Bytes of a text that are counted at a time.
STRIDE = 1 << 20
# Texts whose vectors are made at a time (32 kB each, and some copies).
TOGETHER = 64
# Classes of texts by the power of two in their number of different trigrams.
SIZES = BUCKETS.bit_length()
# A text is accepted from this share of a low cosine of its class on.
ACCEPTED = 0.4


def trigrams(text: str) -> np.ndarray:
    """How often each hashed trigram of bytes occurs in the whole text, gaps between words as one blank."""
    raw = b" " + text.lower().encode("utf-8", "replace").translate(FOLD) + b" "
    counts = np.zeros(BUCKETS, np.float32)
    for at in range(0, len(raw) - 2, STRIDE):
        a = np.frombuffer(raw[at : at + STRIDE + 2], np.uint8).astype(np.uint32)
        gap = a == 32
        code = (a[:-2] << 16 | a[1:-1] << 8 | a[2:])[~(gap[1:-1] & (gap[:-2] | gap[2:]))]
        counts += np.bincount((code * np.uint32(2654435761)) >> 19, minlength=BUCKETS)
    return counts


def _vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    v = np.log1p(np.stack([trigrams(t) for t in texts])) * idf
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one row each) with their languages and the smallest cosines accepted, one for each class of size."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    idf: np.ndarray


def _sizes(x: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(np.count_nonzero(x, axis=1), 1)).astype(np.int64)


def _cluster(x: np.ndarray, k: int, passes: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: up to ``k`` centroids, and each row's largest cosine to one made without that row."""
    centers = x[:1]
    while len(centers) < min(k, len(x)):
        centers = np.vstack([centers, x[np.argmin((x @ centers.T).max(1))]])
    for _ in range(passes):
        near = (x @ centers.T).argmax(1)
        sums = np.stack([x[near == i].sum(0) for i in range(len(centers)) if (near == i).any()])
        centers = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    cosines = x @ centers.T
    near = cosines.argmax(1)
    others = np.stack([x[near == i].sum(0) for i in range(len(centers))])[near] - x
    cosines[np.arange(len(x)), near] = (others * x).sum(1) / np.maximum(np.linalg.norm(others, axis=1), 1e-3)
    return centers, cosines.max(1)


def _least(near: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The smallest cosine accepted in each class of size, from the cosines of training texts.

    The lowest tenth of a class may be mislabelled and does not count. A class
    of fewer than five texts is judged together with shorter ones. Below the
    shortest text, cosines fall with the root of the number of trigrams.
    """
    if len(near) == 1:
        near = np.array([0.5])  # Nothing else tells how near a text of this language is.
    shortest = sizes.min()
    least = np.empty(SIZES)
    for size in range(shortest, SIZES):
        low = next((i for i in range(size, shortest, -1) if ((i <= sizes) & (sizes <= size)).sum() >= 5), shortest)
        pool = np.sort(near[(low <= sizes) & (sizes <= size)])
        least[size] = ACCEPTED * pool[min(len(pool) - 1, -(-len(pool) // 10))]
    least[:shortest] = least[shortest] * 2.0 ** ((np.arange(shortest) - shortest) / 2)
    return least


def fit_languages(docs: DataFrame, learn_from: Column, per_language: int = 1000, clusters: int = 4) -> LanguageModel:
    """Learns from rows where ``learn_from`` holds and ``text`` and ``lang`` are given.

    About ``per_language`` texts of each language are used, chosen by a hash
    of their id; languages with fewer give all. That bounds every clustering
    task. With nothing to learn from the model is empty.
    """
    labelled = docs.where(learn_from & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    counts = labelled.groupBy("lang").count()
    chosen = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30).cast("long")) * F.col("count") < per_language * (1 << 30)
    sample = saved(labelled.join(F.broadcast(counts), "lang").where(chosen).select("lang", "text"), "language-sample")

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen, n = seen + (trigrams(text) > 0), n + 1
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, BUCKETS)), pa.array(np.concatenate([[n], seen]))], names=["gram", "n"])

    seen = dict(sample.select("text").mapInArrow(occurrences, "gram long, n long").groupBy("gram").sum("n").collect())
    idf = np.log((1 + seen.get(-1, 0)) / (1 + np.array([seen.get(g, 0) for g in range(BUCKETS)]))).astype(np.float32) + 1

    def cluster(rows: pa.Table) -> pa.Table:
        texts = sorted(t for t in rows["text"].to_pylist() if LETTER.search(t))
        centers, least = [], []
        if texts:
            x = _vectors(texts, idf)
            centers, near = _cluster(x, clusters)
            once = np.array([i == 0 or t != texts[i - 1] for i, t in enumerate(texts)])
            least = _least(near[once], _sizes(x[once])).tolist()
        return pa.table({"lang": pa.array(rows["lang"].to_pylist()[: len(centers)], pa.string()),
                         "centroid": pa.array([c.astype(np.float32).tobytes() for c in centers], pa.binary()),
                         "least": pa.array([least] * len(centers), pa.list_(pa.float64()))})

    found = sample.groupBy("lang").applyInArrow(cluster, "lang string, centroid binary, least array<double>").collect()
    found = sorted(found, key=lambda r: (r["lang"], bytes(r["centroid"])))
    return LanguageModel([r["lang"] for r in found],
                         np.array([np.frombuffer(r["centroid"], np.float32) for r in found], np.float32).reshape(-1, BUCKETS),
                         np.array([r["least"] for r in found]).reshape(-1, SIZES), idf)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (cosine, 0 to 1) and ``lang_accepted``.

    Only ``text`` is looked at, all of it. A text that is null or has no
    letter is ``und`` with score 0 and rejected, as is every text if the
    model is empty. Columns of the three names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_accepted")
    at = docs.columns.index("text")
    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()),
                           T.StructField("lang_accepted", T.BooleanType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in pieces(batches):
            for start in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(start, TOGETHER)
                texts = batch.column(at).to_pylist()
                known = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if model.languages else []
                pred, score, accepted = ["und"] * len(texts), [0.0] * len(texts), [False] * len(texts)
                if known:
                    x = _vectors([texts[i] for i in known], model.idf)
                    cosines = x @ model.centroids.T
                    for i, size, best, cosine in zip(known, _sizes(x), cosines.argmax(1).tolist(), cosines.max(1).tolist(), strict=True):
                        pred[i], score[i] = model.languages[best], min(1.0, max(0.0, cosine))
                        accepted[i] = cosine >= model.least[best, size]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(pred), pa.array(score), pa.array([bool(a) for a in accepted])],
                    names=[*batch.schema.names, "lang_pred", "lang_score", "lang_accepted"])

    return docs.mapInArrow(predict, schema)
