"""Turns raw documents into token ids, one stage after another.

Each stage gets what the one before kept, written as Parquet and read again, so
a lost executor costs no more than the tasks it ran. All stages but the last
return the columns of ``documents``:

1. ``quality_rules`` drops documents, and whole hosts, that fail the text rules.
2. ``near_duplicates`` keeps one document of each group of near copies.
3. ``repeated_passages`` cuts passages that stand in an earlier document.
4. ``benchmark_leaks`` drops documents that hold a test item.
5. ``tokens`` encodes what is left: ``doc_id, ids, decoded``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platterstat.llm import byte_bpe, decontaminate, quality_rules, simhash_links, substring_dedup
from platterstat.session import new_run_dir
from platterstat.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.drop_rejected(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash_links.keep_one_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return substring_dedup.drop_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return byte_bpe.tokenize(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
