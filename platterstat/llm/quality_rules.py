"""Quality rules judged per document and per host.

Each document is measured against a few text rules. Rule failures are then
added up per host. A host's failure rate is shrunk towards the rate of all
hosts with a beta prior fitted to the hosts themselves, so a host with few
documents isn't condemned by one bad page. Documents of a host whose shrunk
rate is too high go as well.

The text is measured twice, once for the host rates and once for the verdicts,
so that no document text is ever shuffled: only one row per host and task is.
"""

from __future__ import annotations

import uuid
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from platterstat.llm.words import raw_texts
from platterstat.session import new_run_dir

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINE_SHARE = 0.3
WORD_LENGTHS = (2.0, 15.0)
#: A host goes when its shrunk failure rate is above this.
MAX_HOST_RATE = 0.8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], length: int = 3) -> int:
    """Words covered by ``length``-word windows that occur twice or more."""
    windows = list(zip(*(words[shift:] for shift in range(length))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + length - max(start, end)
            end = start + length
    return covered


def measure(text: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text."""
    words = text.split()
    packed = text.translate(None, WHITE_SPACE)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(packed.decode("utf-8", "replace")),
            len(packed) - len(packed.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def text_measures(texts: pa.Array) -> pa.Array:
    columns = zip(*map(measure, raw_texts(texts))) if len(texts) else [[]] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def fails_base(m: Column) -> Column:
    """Too few words, or over half of them in repeated three-word windows."""
    return ((m["n_words"] < MIN_WORDS)
            | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"]))


def fails_any(m: Column) -> Column:
    """Any rule, those included that only count towards the host's rate."""
    length = F.try_divide(m["word_chars"], m["n_words"])
    return (fails_base(m) | (m["n_symbols"] > MAX_SYMBOLS_PER_WORD * m["n_words"])
            | (m["n_dup_lines"] > MAX_DUPLICATE_LINE_SHARE * m["n_lines"])
            | ~length.between(*WORD_LENGTHS))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta parameters fitted to host rates by the method of moments.

    Between-host variance is what remains of the weighted variance of the rates
    after the part that chance alone explains. Hosts that differ by no more
    than chance get a heavy prior, which moves all of them to the common rate.
    """
    total = hosts.agg(F.sum("n_docs").alias("n"), F.sum("n_failed").alias("x"),
                      F.count("*").alias("k")).first()
    if not total["n"]:
        return 1.0, 1.0
    mean = (total["x"] + 0.5) / (total["n"] + 1)
    spread = hosts.agg(F.sum(F.col("n_docs") * F.pow(F.col("n_failed") / F.col("n_docs") - mean, 2))
                       ).first()[0] / total["n"]
    between = spread - mean * (1 - mean) * total["k"] / total["n"]
    weight = min(max(mean * (1 - mean) / between - 1, 1.0), 1e4) if between > 0 else 1e4
    return mean * weight, (1 - mean) * weight


def host_rates(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per host: ``host, n_docs, n_failed, host_rate`` (the shrunk rate).

    Documents without a host count for none. Counts are summed per task before
    the shuffle, so a host with most of the rows costs no more than any other.
    """
    measured = docs.where(F.col(host_col).isNotNull()).select(
        F.col(host_col).alias("host"), text_measures(F.col(text_col)).alias("m"))
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "quality_rules")
    # Read back from files, the list has a known size, so that joins with it needn't shuffle texts if it is small.
    measured.groupBy("host").agg(F.count("*").alias("n_docs"), F.count_if(fails_any(F.col("m"))).alias("n_failed")
                                 ).write.parquet(folder)
    hosts = spark.read.parquet(folder)
    alpha, beta = beta_prior(hosts)
    return hosts.withColumn("host_rate", (F.col("n_failed") + alpha)
                            / (F.col("n_docs") + alpha + beta))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per input row: id, host, the measures, ``base_failed``,
    ``host_rate`` and ``kept``.

    A null text counts as empty and so fails; a null host has a null rate and
    is never a reason to reject. Repeated rows are judged one by one, other
    columns are ignored, and an empty table gives an empty result.
    """
    rates = host_rates(docs, text_col, host_col).select("host", "host_rate")
    measured = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"),
                           text_measures(F.col(text_col)).alias("m"))
    judged = measured.join(rates, "host", "left").withColumn("base_failed", fails_base(F.col("m")))
    return judged.select(
        "doc_id", "host", *(F.col("m")[name].alias(name) for name in MEASURES), "base_failed",
        "host_rate", (~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)
                      ).alias("kept"))


def drop_rejected(docs: DataFrame, text_col: str = "text", host_col: str = "source",
                  max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``docs`` without the rows that ``judge_documents`` doesn't keep; all
    columns stay as they are."""
    host = f"host_{uuid.uuid4().hex}"
    bad_hosts = host_rates(docs, text_col, host_col).where(F.col("host_rate") > max_host_rate)
    return docs.where(~fails_base(text_measures(F.col(text_col)))).join(
        bad_hosts.select(F.col("host").alias(host)), F.col(host_col) == F.col(host), "left_anti")
