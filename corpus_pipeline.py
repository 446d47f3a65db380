"""From raw documents to training sequences.

``run`` applies STAGES in order.  Each stage takes ``(spark, docs, base_dir)``, works on all documents that the
one before it kept, and returns the documents that stay; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import decontamination, exact_dedup, near_dedup, packing, queries, toxicity
from panelkit.session import JobTables


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under the threshold."""
    model = queries.toxicity_model(spark, base_dir, docs)
    return docs.where(toxicity.toxicity_score(model, F.col("text"), spark) < queries.TOXIC_FROM)


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` with an id in ``kept``, repeated rows once; rows without an id all stay."""
    ids = kept.where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    known = docs.where("doc_id IS NOT NULL").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return known.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return keep_documents(docs, exact_dedup.exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return keep_documents(docs, near_dedup.near_duplicates(docs))


def drop_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_benchmark(docs, queries.table(spark, base_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The place of every document's pieces in the training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file(queries.BYTE_RANKS), queries.BYTE_SPECIAL,
                                  queries.END_OF_DOCUMENT, with_ids=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``; each result is stored before the next stage reads it."""
    tables = JobTables(spark, "corpus_pipeline")
    docs, before = queries.table(spark, base_dir, "documents"), None
    for name, stage in STAGES:
        docs = tables.write(stage(spark, docs, base_dir), name)
        if before:
            tables.drop(before)
        before = name
    return docs
