"""Turns a table of documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and
returns a DataFrame; all but the last return the columns of ``docs``. Every
stage reads only what the one before it kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.llm.common import saved
from tabwise.llm.credentials import find_secrets
from tabwise.llm.jobs import packed_documents
from tabwise.llm.language import fit_languages, identify
from tabwise.llm.mixing import mix
from tabwise.llm.near_texts import near_texts

MASK = "<secret>"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Has Spark hand texts to Python in batches of a few MB, unless the session sets another size.

    By default it counts rows only, and 10,000 long texts fill much memory on
    both sides. The setting stays, because a stage runs when its result is written.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")


def beside(docs: DataFrame, judged: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``judged(docs)`` with the columns of ``docs`` only, none of them replaced by one that an operator adds.

    Only ``text`` keeps its name for the operator.
    """
    names = [c if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)]
    return judged(docs.toDF(*names)).select(names).toDF(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents in a language that the labelled ones among them teach.

    Null texts, texts without letters and those unlike every language go. If
    no document has a label there is nothing to judge by, and all with
    letters stay.
    """
    small_batches(spark)
    model = fit_languages(docs, F.lit(True))
    if not model.languages:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    return beside(docs, lambda rows: identify(rows, model).where("lang_accepted"))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, that with the smallest id.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    small_batches(spark)
    kept = near_texts(docs, percent=80).where("doc_id = component_id").select("doc_id").distinct()
    nth = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    named = rows.join(kept, "doc_id", "left_semi").withColumn("nth", nth).where("nth = 1").select("row.*")
    return named.union(docs.where(F.col("doc_id").isNull()))


def masked_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps every document, with the credentials in its text replaced by a mark."""
    small_batches(spark)
    found = beside(docs, lambda rows: find_secrets(rows, mask=MASK))
    if "n_chars" not in docs.columns:
        return found
    return found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or drops documents so that each source has the share of words it should."""
    mixed = mix(docs, carry=True).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Gives every piece of every document its place in a training sequence of 4,096 tokens."""
    small_batches(spark)
    return packed_documents(docs)


STAGES = [
    ("language", known_language),
    ("near-duplicates", distinct_texts),
    ("secrets", masked_secrets),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, each reading the files that the one before it wrote."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
