"""The corpus operators applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import (backoff_model, decontamination, exact_dedup, line_dedup, near_dedup, packing, pii, spelling, suffix_dedup,
                          token_counts, toxicity, vector_codes, warc)
from panelkit.session import JobTables

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_SPECIAL = {"<|endoftext|>": 50256}
END_OF_DOCUMENT = 2


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_dedup.exact_duplicates(table(spark, base_dir, "documents"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens per document and whether they exceed the context limit."""
    return token_counts.count_tokens(table(spark, base_dir, "documents"), tokenizer_file(WORD_VOCABULARY))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(table(spark, base_dir, "documents"), tokenizer_file(BYTE_RANKS),
                                  BYTE_SPECIAL, END_OF_DOCUMENT, with_ids=False)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the crawled pages as WARC files in the shared folder and list the records read back."""
    archives = warc.write_archives(table(spark, base_dir, "pages"), JobTables(spark, "warc").path("archives"))
    return warc.read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


TOXIC_FROM = 0.7


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept back for measuring accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, base_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    labels = table(spark, base_dir, "labels").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    return toxicity.fit(docs.select("doc_id", "text"), labels)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    docs = table(spark, base_dir, "documents")
    score = toxicity.toxicity_score(toxicity_model(spark, base_dir, docs), F.col("text"), spark)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return decontamination.contaminated(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_dedup.near_duplicates(table(spark, base_dir, "documents"))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines of each document that repeat or nearly repeat an earlier line."""
    return line_dedup.repeated_lines(table(spark, base_dir, "documents"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds personal data, and how much of each kind."""
    found = pii.personal_data(table(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.STRICT), F.sha2(pii.written(F.col("base")), 256).alias("base_sha256"),
                        pii.written(F.concat("base", "added")).alias("spans"))


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses when strings that repeat across documents go."""
    return suffix_dedup.repeated_strings(table(spark, base_dir, "documents"), with_text=False)


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code of every embedding, and how far the vectors of its label are from what their codes stand for."""
    return vector_codes.encode(table(spark, base_dir, "embeddings"))


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """The frequent words of the documents, and which of them are probably variants of another one."""
    return spelling.spelling_variants(table(spark, base_dir, "documents"))


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """How probable each document is under a model of the documents that are not held out."""
    held_back = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = backoff_model.score_texts(table(spark, base_dir, "documents"), ~held_back)
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
