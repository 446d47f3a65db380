"""Exact deduplication of texts by content hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.skew import attach_groups
from panelkit.session import JobTables


def normalised(text: Column) -> Column:
    """``text`` with every run of blanks, tabs and line ends as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every row whether it stays: one row per text, that with the smallest id.

    Rows are grouped by a 128-bit hash together with the text itself, so grouping
    compares bytes and two texts with one hash stay apart.  Copies collapse before
    the shuffle, and each row then finds its group by two independent hashes.

    Returns ``id, keep_id, group_size, kept, text_sha256``, one row per input row.
    NULL texts equal empty ones.  A NULL id never wins over another id.  Repeated rows
    (same id, same text) share one decision.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("_id"), normalised(F.col(text_col)).alias("_text"))
    groups = (rows.withColumn("_hash", F.md5("_text")).groupBy("_hash", "_text")
              .agg(F.min("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select(F.concat("_hash", F.sha2("_text", 256)).alias("_key"), "keep_id", "group_size"))
    groups = JobTables(docs.sparkSession, "exact_dedup").write(groups, "groups")
    thin = rows.select("_id", F.md5("_text").alias("_hash"), F.sha2("_text", 256).alias("text_sha256"))
    thin = thin.select("_id", "text_sha256", F.concat("_hash", "text_sha256").alias("_key"))
    return attach_groups(thin, groups, "_key", "group_size", "_id").select(
        F.col("_id").alias(id_col), "keep_id", "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
