"""The corpus pipeline from documents to packed sequences."""

import corpus_pipeline
from panelkit.llm import queries


def test_pipeline_packs_only_kept_documents(spark, sf_small):
    packed = corpus_pipeline.run(spark, sf_small).collect()
    documents = {r["doc_id"] for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id").collect()}
    kept = {r["doc_id"] for r in packed}
    assert kept < documents and len(kept) > len(documents) / 2
    assert max(r["offset"] + r["length"] for r in packed) <= 1024


def test_stages_keep_the_columns_and_accept_an_empty_table(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs.where("false"), sf_small)
        assert left.columns == docs.columns and left.count() == 0


def test_stages_keep_columns_of_any_name(spark, sf_small):
    docs = queries.table(spark, sf_small, "documents").selectExpr("*", "1 AS _score", "2 AS _matches", "3 AS score")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_benchmark):
        kept = stage(spark, docs, sf_small)
        assert kept.columns == docs.columns
        assert 0 < kept.where("_score = 1 AND _matches = 2 AND score = 3").count() < docs.count()
