"""Quality of texts by the votes of their nearest labelled neighbours.

A text is a TF-IDF vector of the shapes of its characters, four at a time:
letters by case, digits, white space, and other characters as they are. How
often a word follows itself is one more feature. Latent semantic analysis of
labelled examples reduces vectors to a few dimensions. The examples' vectors
go to every executor, each text is compared with all of them, and its nearest
vote with their labels by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHAPES = 1 << 12
DIMENSIONS, NEIGHBOURS = 64, 15
# Nearer neighbours count more by this power of their cosine.
SHARPNESS = 8
# Weight of repeated words, which are one feature among hundreds.
REPEATS = 5
SHAPE = bytes(97 if b >= 128 or 97 <= b <= 122 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else max(b, 32) for b in range(256))
# Bytes of a text that are counted at a time.
STRIDE = 1 << 20


def features(text: str | None) -> np.ndarray:
    """How often each hashed shape occurs in the whole text, and last how often a word follows itself, on a log scale."""
    raw = (text or "").encode("utf-8", "replace")
    counts = np.zeros(SHAPES + 1, np.float32)
    shaped = b"  " + raw.translate(SHAPE) + b"  "
    for at in range(0, len(raw), STRIDE):
        s = np.frombuffer(shaped[at : at + STRIDE + 3], np.uint8).astype(np.uint32)
        code = s[:-3] << 24 | s[1:-2] << 16 | s[2:-1] << 8 | s[3:]
        counts[:-1] += np.bincount((code * np.uint32(2654435761)) >> 20, minlength=SHAPES)
    words = raw.lower().split()
    counts[-1] = sum(map(bytes.__eq__, words, words[1:]))
    counts = np.log1p(counts)
    counts[-1] *= REPEATS
    return counts


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class QualityModel:
    """Weights of features, the latent dimensions (a column each), and the examples' vectors and labels."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """How much of the votes of each text's neighbours is for label 1."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        x = np.stack([features(t) for t in texts]) * self.idf
        cosines = _unit(x @ self.axes) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosines, near, 1), 0).astype(np.float64) ** SHARPNESS
        total = votes.sum(1)
        found = (votes * self.labels[near]).sum(1) / np.maximum(total, 1e-300)
        return np.where(total > 1e-12, np.clip(found, 0, 1), self.labels.mean())


def latent(x: np.ndarray, dimensions: int, passes: int = 3) -> np.ndarray:
    """The leading right singular vectors of ``x``, a column each, found from a random start."""
    y = x @ np.random.default_rng(0).standard_normal((x.shape[1], dimensions + 10)).astype(x.dtype)
    for _ in range(passes):
        y = np.linalg.qr(x @ (x.T @ y))[0]
    return np.linalg.svd(y.T @ x, full_matrices=False)[2][:dimensions].T


def fit_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, examples: int = 4000) -> QualityModel:
    """Learns from ``labels`` (``doc_id``, ``label`` 0 or 1) where ``learn_from`` holds and a document has the id.

    About ``examples`` labelled texts are used, chosen by a hash of their id,
    or all if there are fewer. That bounds the one task that analyses them and
    what is sent to executors. Null labels teach nothing.
    """
    known = labels.where(learn_from & F.col("label").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "label").distinct()
    share = examples / max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30).cast("long")) < share * (1 << 30))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def analyse(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "label"])
        x = np.stack([features(t) for t in rows["text"]])
        idf = (np.log((1 + len(x)) / (1 + np.count_nonzero(x, axis=0))) + 1).astype(np.float32)
        x = _unit(x * idf)
        axes = latent(x, min(DIMENSIONS, *x.shape)).astype(np.float32)
        return pd.DataFrame({"idf": [idf.tobytes()], "axes": [axes.tobytes()], "vectors": [_unit(x @ axes).astype(np.float32).tobytes()],
                             "labels": [rows["label"].to_numpy(np.float64).tobytes()]})

    found = sample.groupBy().applyInPandas(analyse, "idf binary, axes binary, vectors binary, labels binary").first()
    if found is None:
        return QualityModel(*[np.zeros(0)] * 4)
    axes = np.frombuffer(found["axes"], np.float32).reshape(SHAPES + 1, -1)
    return QualityModel(np.frombuffer(found["idf"], np.float32), axes,
                        np.frombuffer(found["vectors"], np.float32).reshape(-1, axes.shape[1]), np.frombuffer(found["labels"], np.float64))


def rate_texts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score``, from 0 to 1; higher means that label 1 is likelier.

    Only ``text`` is looked at, all of it. A null or empty text has no
    neighbours and gets the share of label 1 among the examples. Without
    examples every score is 0.5. A column of that name is replaced.
    """
    docs = docs.drop("quality_score")
    at = docs.columns.index("text")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                scores = sent.value.scores(batch.column(at).to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "quality_score"])

    return docs.mapInArrow(rate, T.StructType([*docs.schema, T.StructField("quality_score", T.DoubleType())]))
