"""Each operator over the whole tables of a folder, with its usual parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm import (
    byte_bpe,
    chat,
    clustering,
    fill_in_middle,
    mixing,
    near_duplicates,
    packing,
    perplexity,
    sharding,
    token_files,
    toxicity,
    url_rules,
    vector_search,
)
from tripmill.sources.tables import read_table
from tripmill.workspace import new_run_dir

SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
SHARDS = 8


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, base rules and perplexity verdict of every document."""
    judged = perplexity.with_quality(read_table(spark, base_dir, "documents").select("doc_id", "text", "lang"), keep=["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity")


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of alike texts that every document belongs to."""
    return near_duplicates.duplicate_classes(read_table(spark, base_dir, "documents"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores every document; a fifth of the ids, by checksum, never serves as an example."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, base_dir, "labels").where(~held_out))
    scored = toxicity.with_toxicity(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_file_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all documents as packed token ids and reports what the files hold."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, base_dir, "documents"), path)
    return token_files.document_tokens(token_files.read_token_files(spark, path))


def byte_bpe_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encodes and decodes every document with byte-level BPE."""
    return byte_bpe.with_token_digests(read_table(spark, base_dir, "documents").select("doc_id", "text"), keep=["doc_id"])


def chat_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chat text of every conversation that is not the beginning of another."""
    rendered = chat.render_chat(chat.maximal_conversations(read_table(spark, base_dir, "conversations")))
    return rendered.select("conv_id", F.size("turns").alias("n_turns"), "snapshots", "chat")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judges every page by site rules first, then by patterns of junk sites."""
    rules = [*(url_rules.site_rule(*rule) for rule in SITE_RULES), *url_rules.JUNK_PATTERNS]
    judged = url_rules.judge_urls(read_table(spark, base_dir, "pages"), rules, keep=["page_id"])
    return judged.select("page_id", "host", "path", F.when(F.col("by_site"), F.col("rule")).alias("rule"), "verdict", F.when(~F.col("by_site"), F.col("rule")).alias("pattern"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", vector_search.scaled().alias("vector"))
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deals all documents to shards of equal row counts in random order."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    dealt = sharding.with_shards(docs, SHARDS, ["doc_id", "text_crc32", "size"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    docs = read_table(spark, base_dir, "documents")
    mix = mixing.with_mix(docs, mixing.word_count(), mixing.text_quality(), keep=["doc_id"])
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight clusters of all embeddings, after ten rounds."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", clustering.whole_components().alias("vector"))
    return clustering.with_clusters(vectors)


def fill_in_middle_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rearranges every document for fill-in-the-middle training, and rebuilds its text from the result."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    made = fill_in_middle.with_fill_in_middle(docs, keep=["doc_id"])
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    digests = [F.sha2(c.cast("binary"), 256).alias(name) for c, name in ((F.col("output"), "output_sha256"), (text, "restored_sha256"))]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences of 2,048 tokens."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return packing.with_sequences(packing.token_pieces(docs, with_ids=False)).withColumn("length", F.col("length").cast("long"))
