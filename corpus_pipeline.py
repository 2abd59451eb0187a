"""From raw documents to packed training sequences, in stages that each read what the one before wrote.

Every stage takes rows with null or repeated ids, null and empty texts and further columns of any name, which it keeps.
An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genedup.llm import language, near_duplicates, packing, quality, secrets
from genedup.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labels table, takes for good ones."""
    score = quality.fit_on_labels(spark, sf_dir)
    return docs.where(score("text") >= 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the documents table names; lang becomes the language found.

    Texts in other languages, and letters without sense, are unlike all of these and go.
    """
    classify = language.fit_on_documents(spark, sf_dir, only_typical=True)
    found = docs.select(F.struct("*").alias("doc"), classify("text").alias("answer"))
    lang, _ = language.predicted(F.col("answer"))
    return found.where(lang != language.UNKNOWN).select(*(lang.alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every class of near copies.

    Rows are told apart by a key of their own, as ids may be null or repeated.
    """
    rows = materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-rows")
    classes = near_duplicates.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))
    kept = (rows.select("row", F.col("doc.doc_id").alias("id")).join(classes.select(F.col("doc_id").alias("row"), "class_id"), "row")
            .groupBy("class_id").agg(first.alias("first")).select("first.row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    found = secrets.find_secrets(docs.select(F.struct("*").alias("doc_id"), "text"))
    text = F.when(F.size("spans") == 0, F.col("doc_id.text")).otherwise(secrets.mask(F.col("doc_id.text"), F.col("spans")))
    masked = found.select("doc_id", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return masked.select(*(new.get(c, F.col(f"doc_id.`{c}`")).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [("quality classifier", keep_good), ("language identification", keep_known_languages),
          ("near-duplicate join", keep_one_of_near_copies), ("secret scan", mask_secrets), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
