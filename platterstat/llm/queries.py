"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platterstat.llm import (
    byte_bpe,
    conversation_trie,
    decontaminate,
    exact_matches,
    extendible_shards,
    language_id,
    license_scan,
    merkle_manifest,
    ngram_trie,
    quality_rules,
    simhash_links,
    substring_dedup,
)
from platterstat.sources.tables import read_table


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text rules and host verdict for every document."""
    return quality_rules.judge_documents(read_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words stand in passages seen earlier, and a digest of the rest."""
    return substring_dedup.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of tokens and digests of the ids and of the decoded bytes."""
    return byte_bpe.tokenize(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document."""
    return decontaminate.find_contaminated(read_table(spark, data_dir, "documents"),
                                           read_table(spark, data_dir, "benchmark"))


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash_links.link_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _row_class(divisor: int) -> Column:
    """The remainder that sets documents aside for testing."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit(docs.where(_row_class(4) != 2))
    return docs.select("doc_id", (_row_class(4) == 2).alias("held_out"),
                       language_id.identify(docs, model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def assign_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, of 64 MiB at most."""
    return extendible_shards.assign_shards(read_table(spark, data_dir, "documents"))


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    scored = ngram_trie.score_texts(docs, _row_class(7) != 2)
    return scored.withColumn("held_out", _row_class(7) == 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, and what it finds when a fifth of the texts lose their capitals."""
    docs = read_table(spark, data_dir, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaf = merkle_manifest.record_digest(*fields, F.col("text"))
    reread = F.when(_row_class(5) == 0, merkle_manifest.record_digest(*fields, small)).otherwise(leaf)
    proved = merkle_manifest.prove(docs.select("doc_id", "source", leaf.alias("leaf"), reread.alias("reread")),
                                   "leaf", ["doc_id"], "source")
    return proved.select("doc_id", "leaf", "subroot", "root", merkle_manifest.path_digest(F.col("path")).alias("proof_sha256"),
                         merkle_manifest.fold(F.col("reread"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def match_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, by inner products of whole numbers."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.transform(
        F.col("embedding").cast("array<double>"), lambda x: F.floor(64 * x).cast("double")).alias("embedding"))
    return exact_matches.best_matches(vectors.where("vec_id % 20 = 0"), vectors, 20, "vec_id", "embedding").select(
        "query_id", "rank", F.col("match_id").alias("vec_id"), "score")


def share_conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of conversations whose first turns come from every fifth one."""
    return conversation_trie.prefix_trie(
        read_table(spark, data_dir, "conversations"), F.expr("conv_id - conv_id % 5"),
        F.crc32(F.col("conv_id").cast("string")) % 9, max_head=8)
