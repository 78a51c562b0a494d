"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder of the
input tables, and returns what it keeps with the documents' own columns; the last returns the packed pieces.
Stages are stored, so a lost executor costs no more than the work of its stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.language_id import UNKNOWN, fit_all, predict
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.packing import packed_documents
from ledgerline.llm.quality import judge
from ledgerline.session import materialize

#: Share of held-out labelled documents that score below the limit for documents without a label.
LOST = 0.01
#: Columns of the documents that a prediction would replace, and their names meanwhile.
ASIDE = {"lang_pred": "own lang_pred", "score": "own score"}


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters that have a label or score like held-out labelled ones; all, if there are no labels."""
    labelled = docs.where("lang is not null and text is not null").select("lang", "doc_id", "text", F.expr("pmod(xxhash64(text), 4) = 2").alias("held_out"))
    languages, weights = fit_all(labelled.where("not held_out"))
    if not languages:
        return docs
    right = predict(labelled.where("held_out"), languages, weights, keep_text=False).where("lang = lang_pred")
    # Counted by rounded score, so that the limit comes from all of them without gathering them.
    scores = right.groupBy(F.expr("floor(score * 10000) / 10000D").alias("score")).count()
    least = scores.selectExpr(f"percentile(score, {LOST}, count)").first()[0] or 0.0
    named = predict(docs.withColumnsRenamed(ASIDE), languages, weights)
    own = [F.col(f"`{ASIDE.get(name, name)}`").alias(name) for name in docs.columns]
    return named.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang").isNotNull() | (F.col("score") >= least))).select(own)


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed and the adaptive quality rules."""
    good = judge(docs).where("kept").select("doc_id").distinct()
    return docs.join(good, "doc_id", "left_semi").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near duplicates."""
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packed_documents(docs)


STAGES = [("language", in_a_language), ("quality", of_good_quality), ("near duplicates", without_near_duplicates), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
