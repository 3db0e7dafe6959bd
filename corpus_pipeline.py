"""Turns raw documents into a deduplicated, mixed and tokenised training corpus.

Each stage takes the documents that the one before it kept, from Parquet, and
returns a table; all but the last return documents with their own columns, which
may have any names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.byte_bpe import with_byte_bpe
from tripmill.llm.columns import packed, unpacked
from tripmill.llm.mixing import text_quality, with_mix, word_count
from tripmill.llm.near_duplicates import without_near_duplicates
from tripmill.llm.perplexity import with_quality
from tripmill.llm.toxicity import fit_toxicity, with_toxicity
from tripmill.sources.tables import read_table
from tripmill.workspace import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents with a toxicity score of 0.5 or more."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return unpacked(with_toxicity(packed(docs), model).where(F.col("score") < 0.5), docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the base rules or lie outside their language's perplexity band."""
    return unpacked(with_quality(packed(docs, "lang")).where("kept"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of alike texts."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats each document as often as the mix of sources takes it; what it leaves out goes."""
    mixed = with_mix(packed(docs, "doc_id", "source"), word_count(), text_quality(), keep=["text", "others"])
    repeated = mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return unpacked(repeated, docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, for training."""
    encoded = with_byte_bpe(docs.select("doc_id", "source", "text"), keep=["doc_id", "source"])
    return encoded.select("doc_id", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for i, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
