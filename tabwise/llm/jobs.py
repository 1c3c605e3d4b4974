"""Corpus operators applied to whole tables, one function (spark, tables_dir) per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.llm.common import in_share, saved
from tabwise.llm.credentials import find_secrets, span_text
from tabwise.llm.extraction import extract_text
from tabwise.llm.language import fit_languages, identify
from tabwise.llm.mixing import mix
from tabwise.llm.near_texts import near_texts
from tabwise.llm.near_vectors import near_vectors
from tabwise.llm.neighbours import nearest
from tabwise.llm.packing import pack
from tabwise.llm.ranking import search_documents
from tabwise.llm.scoring import score_texts
from tabwise.llm.sharding import assign_shards
from tabwise.llm.text_quality import fit_quality, rate_texts
from tabwise.llm.tokens import token_pieces
from tabwise.sources.tables import read_table

SHARDS = 64


def tokenizer_file() -> str:
    """The vocabulary used unless a caller names another, in the folder given by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096) -> DataFrame:
    """Where each piece of each document goes: its sequence and offset, and a checksum of its token ids."""
    pieces = token_pieces(docs, tokenizer or tokenizer_file(), capacity)
    return pack(saved(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"), capacity)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs all documents into as few sequences of 4,096 tokens as it can."""
    return packed_documents(read_table(spark, tables_dir, "documents"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    mixed = mix(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one of 64 shards it is stored on."""
    return assign_shards(read_table(spark, tables_dir, "documents"), [f"shard-{i:03d}" for i in range(SHARDS)])


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them by id."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_share(F.col("doc_id"), 4, 2)
    found = identify(docs.select("doc_id", "text"), fit_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_accepted")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in every document: counts by kind, a digest of the well-known forms, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select("doc_id", of("assign"), of("access"), of("hex"),
                        F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of nine tenths of them by id."""
    return score_texts(read_table(spark, tables_dir, "documents"), in_share(F.col("doc_id"), 10, 0))


def find_near_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their five-word shingles; the smallest id of each is kept."""
    found = near_texts(read_table(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def find_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equally labelled embeddings with a cosine of 0.98 or more; the smallest id of each is kept."""
    found = near_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def search_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings by inner product for every twentieth id."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that best match the words of each benchmark item."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def rate_documents(spark: SparkSession, tables_dir: str, least: float = 0.3) -> DataFrame:
    """The quality of every document, learnt from the labels of four fifths of them by id."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = in_share(F.col("doc_id"), 5, 0)
    model = fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label")), ~held_out)
    score = F.col("quality_score")
    return rate_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= least).cast("int").alias("predicted"))
