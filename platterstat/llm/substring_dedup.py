"""Removal of passages that occur earlier in the corpus, with suffix subtrees.

A passage is a window of 20 consecutive words. Every word goes that lies in a
window whose words also start earlier: in a document with a smaller id, or
earlier in the same one. Rows with the same id, or none, are documents of their
own, in the order of the rows.

A suffix tree of the corpus would show such windows as nodes at a depth of 20
words or more with several leaves below. The tree is never built as a whole:

1. Every window has an anchor, the run of five words in it with the lowest
   hash. Equal windows have equal anchors, so the suffixes of all occurrences
   of a window share the anchor as a prefix. Anchors are counted, and windows
   whose anchor occurs once are unique and leave the job here.
2. The remaining suffixes are dealt out by prefix: the five words of the anchor,
   or, where more occurrences share these than fit a task, the whole window.
3. Each group sorts its suffixes, which puts the leaves of one deep node side
   by side. The earliest leaf stays, all others are repeats.

Hashes only choose and route; the sorted suffixes are words, so the result is
exact. Equal fragments are merged in each task before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from platterstat.llm.words import raw_texts, row_values, run_hashes, word_hashes
from platterstat.session import new_run_dir

WINDOW_WORDS = 20
ANCHOR_WORDS = 5
#: Prefixes with more occurrences are made longer.
GROUP_SUFFIXES = 20_000
_LAST_ID = (1 << 63) - 1


def window_anchors(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each window, where its anchor starts; and the hash of the run at each word."""
    runs = run_hashes(word_hashes(words), ANCHOR_WORDS)
    at = np.arange(len(runs))
    reach, span = 1, WINDOW_WORDS - ANCHOR_WORDS + 1
    while reach < span and len(at):
        step = min(reach, span - reach)
        first, later = at[:-step], at[step:]
        at = np.where(runs[later] < runs[first], later, first)
        reach += step
    return at, runs


def _anchor_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document and anchor hash: in how many places it is an anchor."""
    for batch in batches:
        keys, found, times = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for key, text in zip(batch.column("key").to_pylist(), raw_texts(batch.column("text"))):
            at, runs = window_anchors(text.split())
            hashes, counts = np.unique(runs[np.unique(at)], return_counts=True)
            keys.append(np.full(len(hashes), key))
            found.append(hashes)
            times.append(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(keys)), pa.array(np.concatenate(found).view(np.int64)),
             pa.array(np.concatenate(times))], ["key", "anchor", "times"])


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words that the repeated windows of an anchor cover, once per batch.

    ``start`` is the word at which the first of the ``windows`` begins.
    """
    names = ["prefix", "words", "windows", "id", "key", "start"]
    for batch in batches:
        rows: dict[tuple[int, bytes, int], tuple[int, int, int]] = {}
        texts = raw_texts(batch.column("row").field("text"))
        for doc, row, text, shared, crowded in zip(batch.column("id").to_pylist(), batch.column("key").to_pylist(),
                                                   texts, row_values(batch.column("shared")),
                                                   row_values(batch.column("crowded"))):
            if not len(shared) + len(crowded):
                continue
            words = text.split()
            at, runs = window_anchors(words)
            anchors = runs.view(np.int64)
            joined = b" ".join(words)
            ends = np.cumsum([len(word) + 1 for word in words]).tolist()
            firsts = np.flatnonzero(np.diff(at, prepend=-1))
            counts = np.diff(firsts, append=len(at))
            chosen = np.isin(anchors[at[firsts]], shared)
            pieces = [(first, count, int(anchors[at[first]])) for first, count in
                      zip(firsts[chosen].tolist(), counts[chosen].tolist())]
            if len(crowded):
                whole = run_hashes(word_hashes(words), WINDOW_WORDS).view(np.int64)
                pieces += [(first, 1, int(whole[first])) for first in
                           np.flatnonzero(np.isin(anchors[at], crowded)).tolist()]
            for first, count, prefix in pieces:
                key = (prefix, joined[ends[first - 1] if first else 0:
                                      ends[first + count + WINDOW_WORDS - 2] - 1], count)
                place = (doc, row, first)
                if rows.setdefault(key, place) > place:
                    rows[key] = place
        columns = [[*k, *v] for k, v in rows.items()]
        types = [pa.int64(), pa.binary(), *[pa.int64()] * 4]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in columns], kind) for i, kind in enumerate(types)], names)


def earliest_windows(fragments: list[tuple[bytes, int, int, int, int]]) -> list[int]:
    """For each ``(words, windows, id, key, start)`` of one prefix, a bit per window:
    1 if no equal window of the group starts earlier."""
    if len(fragments) == 1 and fragments[0][1] == 1:
        return [1]
    leaves = []
    for row, (words, windows, doc, key, start) in enumerate(fragments):
        spaces = [-1]
        for _ in range(WINDOW_WORDS + windows - 2):
            spaces.append(words.index(b" ", spaces[-1] + 1))
        spaces.append(len(words))
        leaves += [(words[spaces[i] + 1:spaces[i + WINDOW_WORDS]], doc, key, start + i, row, i)
                   for i in range(windows)]
    leaves.sort()
    bits = [0] * len(fragments)
    node = None
    for suffix, _, _, _, row, i in leaves:
        if suffix != node:
            node = suffix
            bits[row] |= 1 << i
    return bits


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fragments come sorted by prefix; out go those with windows that stay."""
    prefix, group = None, []
    out: list[tuple[int, int, int]] = []

    def close() -> None:
        out.extend((key, start, bits) for (_, _, _, key, start), bits
                   in zip(group, earliest_windows(group)) if bits)

    def flush() -> pa.RecordBatch:
        table = np.array(out, np.int64).reshape(-1, 3)
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(table[:, i]) for i in range(3)],
                                          ["key", "start", "bits"])

    for batch in batches:
        columns = [batch.column(i).to_pylist() for i in range(batch.num_columns)]
        for found, *fragment in zip(*columns):
            if found != prefix:
                if group:
                    close()
                prefix, group = found, []
            group.append(tuple(fragment))
        yield flush()
    if group:
        close()
    yield flush()


_CLEANED = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()),
                       StructField("kept_text", StringType())])


@F.arrow_udf(_CLEANED)
def _without_repeats(texts: pa.Array, anchors: pa.Array, starts: pa.Array, bits: pa.Array) -> pa.Array:
    counts, removed, kept = [], [], []
    for text, repeated, first, mask in zip(raw_texts(texts), row_values(anchors), row_values(starts),
                                           row_values(bits)):
        words = text.split()
        gone = 0
        if len(repeated):
            at, runs = window_anchors(words)
            repeats = np.isin(runs.view(np.int64)[at], repeated)
            for i in range(WINDOW_WORDS - ANCHOR_WORDS + 1):
                repeats[first[(mask >> i) & 1 == 1] + i] = False
            edges = np.zeros(len(words) + 1, np.int64)
            edges[:len(at)] += repeats
            edges[WINDOW_WORDS:WINDOW_WORDS + len(at)] -= repeats
            stays = np.cumsum(edges[:-1]) == 0
            gone = len(words) - int(stays.sum())
            words = [word for word, stay in zip(words, stays.tolist()) if stay] if gone else words
        counts.append(len(words) + gone)
        removed.append(gone)
        kept.append(b" ".join(words))
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
         pa.array(kept, pa.binary()).cast(pa.string())], _CLEANED.names)


def _cleaned(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row`` (the input row, its text under ``text`` too) and ``cleaned``."""
    spark = docs.sparkSession
    # Rows are stored with their keys, as a second reading of the input could number them otherwise.
    folder = new_run_dir(spark, "substring_dedup")
    # Both uses below need the key and the whole row, no more, so that they share one shuffle of the texts.
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct(
        F.col(text_col).alias("text"),
        F.struct(*(docs[f"`{name}`"] for name in docs.columns if name != text_col)).alias("rest")
    ).alias("row")).write.option("compression", "zstd").parquet(folder)
    packed = spark.read.parquet(folder)
    anchors = packed.select("key", "row.text").mapInArrow(_anchor_counts, "key long, anchor long, times long")
    repeated = anchors.groupBy("anchor").agg(F.sum("times").alias("total")).where("total > 1")
    lists = anchors.join(repeated, "anchor").groupBy("key").agg(
        F.collect_set(F.when(F.col("total") <= GROUP_SUFFIXES, F.col("anchor"))).alias("shared"),
        F.collect_set(F.when(F.col("total") > GROUP_SUFFIXES, F.col("anchor"))).alias("crowded"))
    marked = packed.join(lists, "key", "left")
    doc = F.coalesce(F.col(f"row.rest.`{id_col}`").cast("long"), F.lit(_LAST_ID))
    stays = marked.withColumn("id", doc).mapInArrow(
        _fragments, "prefix long, words binary, windows long, id long, key long, start long"
    ).repartition("prefix").sortWithinPartitions("prefix").mapInArrow(
        _subtrees, "key long, start long, bits long").groupBy("key").agg(
        F.collect_list(F.struct("start", "bits")).alias("stays"))
    none = F.array().cast("array<bigint>")
    return marked.join(stays, "key", "left").select("row", _without_repeats(
        F.col("row.text"), F.coalesce(F.concat("shared", "crowded"), none),
        F.coalesce("stays.start", none), F.coalesce("stays.bits", none)).alias("cleaned"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, n_words, n_removed, kept_text`` (the
    words that stay, joined by one space).

    A null text has no words. Documents without an id come last. Of rows with
    the same id, or none, the first in the table counts as the earlier document.
    Other columns are ignored; an empty table gives an empty result.
    """
    cleaned = _cleaned(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
                       "doc_id", "text")
    return cleaned.select("row.rest.doc_id", "cleaned.*")


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 length_col: str = "n_chars") -> DataFrame:
    """``docs`` with repeated passages cut out of the texts.

    Texts without a repeat stay as they are, line breaks included. The column
    ``length_col``, if there is one, gets the new length of a changed text.
    """
    changed = F.col("cleaned.n_removed") > 0
    new_text = F.when(changed, F.col("cleaned.kept_text")).otherwise(F.col("row.text"))

    def value(name: str) -> Column:
        if name == text_col:
            return new_text
        old = F.col(f"row.rest.`{name}`")
        if name == length_col:
            return F.when(changed, F.length("cleaned.kept_text")).otherwise(old).cast(docs.schema[name].dataType)
        return old

    return _cleaned(docs, id_col, text_col).select(*(value(name).alias(name) for name in docs.columns))
