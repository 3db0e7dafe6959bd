"""Every stage of the corpus pipeline on a few made-up documents whose extra columns carry the names of columns that stages add."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["score", "kept", "n_words", "size", "taken", "copies", "copy", "target", "row", "others", "dotted.name"]


@pytest.fixture(scope="module")
def documents(spark):
    texts = [None, "", "one two", *(" ".join(f"word{(i * k) % 83}" for k in range(90)) for i in range(1, 9))]
    rows = [(i, t, "en" if i % 2 else None, "web" if i % 3 else None) for i, t in enumerate([*texts, texts[-1]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.select("*", *(F.concat(F.lit(f"{c} of "), "doc_id").alias(c) for c in CLASHING))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_returns_documents_unchanged(spark, documents, scratch_dir, name, stage):
    spark.createDataFrame([(3, 0), (4, 0)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    given = {tuple(r) for r in documents.collect()}
    result = stage(spark, documents, scratch_dir)
    assert result.schema.simpleString() == documents.schema.simpleString()
    rows = {tuple(r) for r in result.collect()}
    assert rows and rows <= given
    assert stage(spark, documents.where("false"), scratch_dir).count() == 0


def test_last_stage_encodes_any_documents(spark, documents, scratch_dir):
    clashing = documents.withColumns({"token_ids": F.lit("old"), "decoded": F.lit("old"), "n_tokens": F.lit(-1)})
    rows = {r.doc_id: r for r in corpus_pipeline.encode_tokens(spark, clashing.unionByName(clashing), scratch_dir).collect()}
    assert len(rows) == documents.count()
    assert (rows[0].n_tokens, rows[0].token_ids, rows[1].n_tokens) == (0, b"", 0) and rows[3].n_tokens >= 90
    assert corpus_pipeline.encode_tokens(spark, clashing.where("false"), scratch_dir).count() == 0


def test_pipeline_ends_in_tokens(spark, documents, scratch_dir):
    spark.createDataFrame([(3, 0), (4, 0)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    tokens = corpus_pipeline.run(spark, scratch_dir)
    assert tokens.columns == ["doc_id", "source", "n_tokens", "token_ids"]
    assert tokens.count() > 0 and tokens.where("n_tokens * 4 <> octet_length(token_ids)").count() == 0
