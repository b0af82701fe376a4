"""Finds test items of benchmarks inside training documents.

The test items form a small inverted index with BM25 weights, and every passage
of every document is a query against it. Weights are divided by what an item
scores against itself, so a score is the share of the item that was found, and
one threshold serves all items.

The search is a block-max WAND. Items are numbered in blocks, and for each term
and block the index has the term's highest weight. Only a block in which the
query's highest weights add up to the threshold can hold a match, and only there
are items scored. All items at or above the threshold are retrieved, and each is
verified: enough of its question and of its answer must stand in the passage.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from platterstat.llm.words import raw_texts

K1, B = 1.2, 0.75
#: Share of an item's own score that a passage must reach.
MIN_SCORE = 0.6
SHINGLE_WORDS = 5
#: Share of the five-word shingles of question and answer that the passage must hold.
MIN_OVERLAP = 0.8
BLOCK_ITEMS = 4
#: Items of one index, which goes to every task. More items are searched with more indexes.
INDEX_ITEMS = 20_000
_PUNCTUATION = bytes(byte if chr(byte).isalnum() or byte >= 128 else 32 for byte in range(256))
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")

_HITS = ArrayType(StructType([
    StructField("item_id", LongType()), StructField("score", DoubleType()),
    StructField("question_overlap", DoubleType()), StructField("answer_overlap", DoubleType())]))


def terms(text: bytes) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().translate(_PUNCTUATION).split()


def question_and_answer(text: str) -> tuple[str, str]:
    """The last sentence is the answer; a single sentence is a question only."""
    sentences = _SENTENCE_END.split(text.strip())
    return (" ".join(sentences[:-1]), sentences[-1]) if len(sentences) > 1 else (text, "")


def overlap(part: list[bytes], passage: bytes) -> float:
    """Share of the shingles of ``part`` in ``passage`` (terms between spaces).

    Part of fewer than five terms is one shingle; an empty one is found anywhere.
    """
    shingles = [part[i:i + SHINGLE_WORDS] for i in range(max(1, len(part) - SHINGLE_WORDS + 1))]
    return sum(b" " + b" ".join(words) + b" " in passage for words in shingles) / len(shingles) if part else 1.0


class ItemIndex:
    """BM25 weights of test items by term, with the highest weight per block of items."""

    def __init__(self, items: list[tuple[int, str, str]]):
        parsed = [(item, terms(question.encode()), terms(answer.encode()))
                  for item, question, answer in sorted(items)]
        self.items = [row for row in parsed if row[1] or row[2]]
        counts = [Counter(question + answer) for _, question, answer in self.items]
        spread = Counter(term for count in counts for term in count)
        self.number = {term: i + 1 for i, term in enumerate(spread)}  # 0 is any other term
        lengths = np.array([sum(count.values()) for count in counts], float)
        self.longest = int(lengths.max(initial=1))
        blocks = -(-len(self.items) // BLOCK_ITEMS)
        self.postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        highest: dict[tuple[int, int], float] = defaultdict(float)
        for i, count in enumerate(counts):
            slow = K1 * (1 - B + B * lengths[i] / lengths.mean())
            weights = {term: np.log1p((len(counts) - spread[term] + 0.5) / (spread[term] + 0.5))
                       * n * (K1 + 1) / (n + slow) for term, n in count.items()}
            own = sum(weights.values())
            for term, weight in weights.items():
                number = self.number[term]
                self.postings[number].append((i, weight / own))
                highest[number, i // BLOCK_ITEMS] = max(highest[number, i // BLOCK_ITEMS], weight / own)
        # The block maxima of term t are entries first[t] to first[t + 1].
        entries = sorted(highest.items())
        self.blocks = blocks
        self.block = np.array([block for (_, block), _ in entries], np.int64)
        self.highest = np.array([weight for _, weight in entries])
        self.first = np.searchsorted(np.array([term for (term, _), _ in entries], np.int64),
                                     np.arange(len(spread) + 2))

    def bounds(self, query: np.ndarray) -> np.ndarray:
        """The highest possible score in each block, for distinct term numbers."""
        sizes = self.first[query + 1] - self.first[query]
        at = np.repeat(self.first[query] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(self.block[at], self.highest[at], self.blocks)

    def search(self, query: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """All items, by place, whose score for the query is at or above the threshold."""
        open_blocks = set(np.flatnonzero(self.bounds(query) >= threshold - 1e-9).tolist())
        if not open_blocks:
            return []
        scores: dict[int, float] = defaultdict(float)
        for term in query.tolist():
            for item, weight in self.postings[term]:
                if item // BLOCK_ITEMS in open_blocks:
                    scores[item] += weight
        return [(item, score) for item, score in scores.items() if score >= threshold - 1e-9]

    def matches(self, text: bytes) -> list[dict]:
        """Verified items in a text. Passages are four times as long as the longest
        item and overlap by its length, so that each item's copy lies within one."""
        words = terms(text)
        numbers = np.fromiter(map(self.number.get, words, repeat(0)), np.int64, len(words))
        best: dict[int, dict] = {}
        for start in range(0, max(1, len(words) - self.longest), 3 * self.longest):
            end = start + 4 * self.longest
            query = np.unique(numbers[start:end])
            query = query[query > 0]
            if not len(query):
                continue
            for item, score in self.search(query, MIN_SCORE):
                item_id, question, answer = self.items[item]
                passage = b" " + b" ".join(words[start:end]) + b" "
                found = overlap(question, passage), overlap(answer, passage)
                if min(found) >= MIN_OVERLAP and score > best.get(item_id, {"score": 0})["score"]:
                    best[item_id] = {"item_id": item_id, "score": min(score, 1.0),
                                     "question_overlap": found[0], "answer_overlap": found[1]}
        return list(best.values())


def item_lists(items: DataFrame, id_col: str, text_col: str) -> list[list[tuple[int, str, str]]]:
    """The items of each index: about ``INDEX_ITEMS``, so its size is bounded."""
    usable = items.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("item"), F.col(text_col).alias("text")).distinct()
    parts = -(-usable.count() // INDEX_ITEMS)
    return [[(row["item"], *question_and_answer(row["text"])) for row in usable.where(
        F.pmod(F.xxhash64("item"), F.lit(parts)) == part).collect()] for part in range(parts)]


def contamination(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text") -> Column:
    """An array column for ``docs`` with the test items found in each text.

    Null texts and items hold nothing. Items without a word are skipped.
    """
    def search(listed: list[tuple[int, str, str]]) -> Column:
        shared = docs.sparkSession.sparkContext.broadcast(listed)

        @F.arrow_udf(_HITS)
        def matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = ItemIndex(shared.value)
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                                       ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))
            for texts in batches:
                yield pa.array([index.matches(text) for text in raw_texts(texts)], kind)

        return matches(F.col(text_col))

    found = [search(listed) for listed in item_lists(items, item_id_col, item_text_col)]
    return reduce(F.concat, found) if found else F.array().cast(_HITS)


def find_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per document and test item in it: ``doc_id, item_id, score,
    question_overlap, answer_overlap``. Repeated rows are searched one by one;
    an empty table on either side gives an empty result."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.inline(contamination(docs, items, text_col)))


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a test item."""
    return docs.where(F.size(contamination(docs, items, text_col)) == 0)
