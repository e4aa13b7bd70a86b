"""From raw documents to packed training sequences: toxic texts, texts in no language and near duplicates go.

Every stage takes ``(spark, docs, base_dir)`` and works on all documents that the stage before it kept. Its result is
written as Parquet and read back, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annuflow.llm import jaccard_join, language, packing, toxicity
from annuflow.llm.corpus import stored
from annuflow.llm.membership import split_by_key
from annuflow.sources.tables import read_table


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one column beside its text, so that results can't clash with its columns."""
    return docs.select(F.struct("*").alias("document"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic; a null or empty text stays."""
    model = toxicity.Model(toxicity.examples_of(docs, read_table(spark, base_dir, "labels")))
    scored = toxicity.score_toxicity(_whole_rows(docs), model, key="document")
    return scored.where("predicted = 0").select("document.*")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language; null texts and texts without a letter go."""
    found = language.identify(_whole_rows(docs), language.labelled_profiles(docs), key="document")
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id. Documents without an id stay."""
    others = stored(jaccard_join.similar_documents(docs).where("doc_id <> component_id").select("doc_id"), "others")
    unsure, kept = split_by_key(docs, "doc_id", others)
    return kept.union(unsure.join(others, "doc_id", "left_anti").select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The remaining documents' pieces with their sequence and place in it."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages, one after another, on the documents table in ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs
