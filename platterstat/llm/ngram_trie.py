"""Log-probabilities of texts under a trigram model kept in an Elias-Fano trie.

The trie has a node for every word, word pair and run of three words in the
training texts, with its exact count; none is left out for being rare. A node is
named by a 52-bit hash of the words on its path; with ten billion nodes, one
unseen run in 400,000 is taken for a seen one.

The trie is dealt out in shards by these names, so that common contexts are
spread over many shards and no task or machine holds all of it. The nodes of a
shard are kept as Elias-Fano code: low bits as they are, high bits as gaps in a
bit vector. Their number grows with the texts. Texts are read in chunks. A chunk
sends each shard its distinct nodes once, with their counts in its training texts;
the shard answers with the sums over all chunks, and the chunk scores its texts.

The probability of a word after a context is its share there, mixed with its
probability after the context's last words; the latter counts as ``PRIOR``
further sightings of the context. Single words have add-one probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from platterstat.llm.words import raw_texts, run_hashes, word_hashes

#: The token after the last word; no word holds a space.
END = b" "
#: Weight of the shorter context for pairs and for runs of three words.
PRIOR = (2000.0, 20.0)
_NODE_BITS = 52
#: Texts whose nodes make up a shard, which one task holds.
SHARD_TEXT_BYTES = 4 << 20
_LEAST_SHARD_BITS = 6
_LOW_BITS = 32
_CHUNK_BYTES = 12_000_000
_HELD_NODES = 4_000_000
_TEXTS, _NODES = range(2)
_SENT = "shard int, kind int, chunk long, data binary, counts binary"


def tokens(text: bytes) -> list[bytes]:
    """Words with A-Z in lower case, and the end."""
    return [*text.lower().split(), END]


def nodes_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that end at each token, one row per level, and where texts begin.

    A text begins after an end. Its first token has no node on the third level,
    which is written as 0. Odd names are single words.
    """
    sizes, hashes = [], [word_hashes([END])]
    for some in batched(texts, 256):  # as single words take much more memory than their hashes
        found = [tokens(text) for text in some]
        sizes += map(len, found)
        hashes.append(word_hashes(list(chain.from_iterable(found))))
    sizes, hashes = np.array(sizes), np.concatenate(hashes)
    starts = np.cumsum(sizes) - sizes
    one, even, spare = np.uint64(1), ~np.uint64(1), np.uint64(64 - _NODE_BITS)
    nodes = np.zeros((3, len(hashes) - 1), np.uint64)
    nodes[0] = run_hashes(hashes, 1)[1:] >> spare | one
    nodes[1] = run_hashes(hashes, 2) >> spare & even
    nodes[2, 1:] = run_hashes(hashes, 3) >> spare & even
    nodes[2, starts] = 0
    return nodes, starts


def _distinct(values: np.ndarray) -> np.ndarray:
    """The different values, increasing. Sorting is ten times as fast here as the
    hash table of ``np.unique``."""
    values = np.sort(values, axis=None)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def _packed(values: np.ndarray) -> bytes:
    """How many numbers there are, and their bytes: all lowest ones first, so that
    small numbers compress well."""
    data = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    if not size:
        return np.empty(0, np.uint64)
    data = pa.decompress(pa.py_buffer(data)[8:], size * 8, "zstd")
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _by_shard(nodes: np.ndarray, shard_bits: int) -> Iterator[tuple[int, int, bytes]]:
    """Where each shard's part of the increasing nodes begins and ends, and its packed gaps."""
    name_bits = _NODE_BITS - shard_bits
    edges = np.searchsorted(nodes >> np.uint64(name_bits), np.arange(2**shard_bits + 1, dtype=np.uint64)).tolist()
    names = nodes & np.uint64((1 << name_bits) - 1)
    gaps = np.diff(names, prepend=np.uint64(0))
    firsts = [edge for edge in set(edges) if edge < len(nodes)]
    gaps[firsts] = names[firsts]
    for start, end in zip(edges, edges[1:]):
        yield start, end, _packed(gaps[start:end])


def _sent(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)],
                                      ["shard", "kind", "chunk", "data", "counts"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their texts, of ``_CHUNK_BYTES`` or one text more."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
        start = size = 0
        for end, length in enumerate(sizes, 1):
            size += length
            if size >= _CHUNK_BYTES or end == len(sizes):
                part = batch.slice(start, end - start)
                yield part, raw_texts(part.column("text"))
                start, size = end, 0


def _send(shard_bits: int):
    """The texts of a chunk, and its nodes with their counts in the texts to learn from.

    Every shard gets a row of every chunk, as each also tells how many words it has
    counted. A chunk of texts that aren't scored has no number and gets no answers.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _chunks(batches):
            chunk, sent = part.column("row")[0].as_py(), []
            if chunk is not None:
                sink = pa.BufferOutputStream()
                part_texts = part.select(["doc_id", "text"])
                with pa.ipc.new_stream(sink, part_texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(part_texts)
                # Row numbers count within a partition, whose number is in the high bits.
                sent.append(((chunk + (chunk >> 33)) % 2**shard_bits, _TEXTS, chunk, sink.getvalue().to_pybytes(), None))
            nodes, starts = nodes_of(texts)
            learned = np.repeat(part.column("learned").to_numpy(zero_copy_only=False), np.diff(starts, append=nodes.shape[1]))
            names = _distinct(nodes)
            counts = np.zeros(len(names), np.int64)
            found, times = np.unique(nodes[:, learned], return_counts=True)
            counts[np.searchsorted(names, found)] = times
            counts[names == 0] = 0
            del nodes, texts
            rows = chain(sent, ((shard, _NODES, chunk, gaps, _packed(counts[start:end]))
                                for shard, (start, end, gaps) in enumerate(_by_shard(names, shard_bits))))
            for some in batched(rows, 8):  # a few shards at a time, as all rows together are several times the texts
                yield _sent(some)

    return send


class TrieShard:
    """Increasing names of nodes, below ``2 ** name_bits``, as Elias-Fano code."""

    def __init__(self, names: np.ndarray, name_bits: int):
        high = (names >> np.uint64(_LOW_BITS)).astype(np.int64)
        size = len(names) + (1 << name_bits - _LOW_BITS) + 2
        bits = np.zeros(-(-size // 64) * 64, np.uint8)
        bits[high + np.arange(len(names))] = 1
        self.high = np.packbits(bits, bitorder="little").view("<u8")
        self.zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(self.high).astype(np.int64))[:-1]])
        self.low = names.astype(np.uint32)

    def _before_bucket(self, bucket: np.ndarray) -> np.ndarray:
        """How many names have high bits below ``bucket``: the ones before its zero bit."""
        block = np.maximum(np.searchsorted(self.zeros, bucket, "left") - 1, 0)
        left = bucket - self.zeros[block]  # the zero to find in this block, from 1
        bits, at = ~self.high[block], np.zeros(len(bucket), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            part = np.bitwise_count(bits >> at.astype(np.uint64) & np.uint64((1 << width) - 1)).astype(np.int64)
            beyond = part < left
            left = np.where(beyond, left - part, left)
            at = np.where(beyond, at + width, at)
        return np.where(bucket > 0, block * 64 + at + 1 - bucket, 0)

    def find(self, names: np.ndarray) -> np.ndarray:
        """The place of each name in the shard; -1 if it isn't there."""
        bucket = (names >> np.uint64(_LOW_BITS)).astype(np.int64)
        at, limit = self._before_bucket(bucket), self._before_bucket(bucket + 1)
        end, wanted = limit.copy(), names.astype(np.uint32)
        open_at = np.flatnonzero(at < end)
        while len(open_at):  # halve the ranges in step
            middle = (at[open_at] + end[open_at]) // 2
            below = self.low[middle] < wanted[open_at]
            at[open_at[below]] = middle[below] + 1
            end[open_at[~below]] = middle[~below]
            open_at = open_at[at[open_at] < end[open_at]]
        hit = at < limit
        hit[hit] = self.low[at[hit]] == wanted[hit]
        return np.where(hit, at, -1)


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Increasing names and the sums of their counts."""
    if not held:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    names, counts = (np.concatenate(part) for part in zip(*held))
    order = np.argsort(names, kind="stable")
    names, counts = names[order], counts[order]
    firsts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    return names[firsts], np.add.reduceat(counts, firsts)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _answer(shard_bits: int):
    """A shard's counts, summed over all chunks, for the nodes of each chunk.

    Rows come sorted by shard and kind. An answer has the shard's numbers of words
    and of different words, and the counts of the chunk's nodes. Texts pass through.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_rows(batches), itemgetter(0)):
            held, size, asked = [], 0, []
            for _, kind, chunk, data, counts in rows:
                if kind == _TEXTS:
                    yield _sent([(-1, kind, chunk, data, None)])
                    continue
                if chunk is not None:
                    asked.append((chunk, data))
                names, counts = np.cumsum(_unpacked(data), dtype=np.uint64), _unpacked(counts).astype(np.int64)
                seen = counts > 0
                if not seen.any():
                    continue
                held.append((names[seen], counts[seen]))
                size += len(held[-1][0])
                if size > 2 * len(held[0][0]) + _HELD_NODES:
                    held, size = [_merged(held)], 0
            names, counts = _merged(held)
            trie, single = TrieShard(names, _NODE_BITS - shard_bits), names & np.uint64(1) == 1
            sums = [counts[single].sum(), single.sum()]
            counts = np.append(counts, 0)  # what isn't found has the last place
            del held, names
            for chunk, data in asked:
                found = counts[trie.find(np.cumsum(_unpacked(data), dtype=np.uint64))]
                yield _sent([(shard, _NODES, chunk, _packed(np.concatenate([sums, found])), None)])

    return answer


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by chunk and shard, the texts first."""
    for _, rows in groupby(_rows(batches), itemgetter(2)):
        part = pa.ipc.open_stream(next(rows)[3]).read_next_batch()
        answers = [_unpacked(row[3]).view(np.int64) for row in rows]
        total, kinds = (sum(int(answer[i]) for answer in answers) for i in (0, 1))
        nodes, starts = nodes_of(raw_texts(part.column("text")))
        names, counts = _distinct(nodes), np.concatenate([answer[2:] for answer in answers])
        del answers
        # Each level is looked up in order, which is much faster.
        levels = (np.unique(level, return_inverse=True) for level in nodes)
        word, pair, triple = (counts[np.searchsorted(names, found)][places] for found, places in levels)
        del names, counts, nodes
        base = (word + 1) / (total + kinds + 1)
        before = np.concatenate([[0], word[:-1]])
        before[starts] = word[np.append(starts[1:], len(word)) - 1]  # the end's count
        chance = (pair + PRIOR[0] * base) / (before + PRIOR[0])
        longer = (triple[1:] + PRIOR[1] * chance[1:]) / (pair[:-1] + PRIOR[1])
        inner = np.ones(len(word), bool)
        inner[starts] = False
        chance[1:] = np.where(inner[1:], longer, chance[1:])
        sizes = np.diff(starts, append=len(word))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(sizes), pa.array(np.add.reduceat((word > 0).astype(np.int64), starts)),
             pa.array(np.full(len(starts), total)), pa.array(np.add.reduceat(np.log10(base), starts)),
             pa.array(np.add.reduceat(np.log10(chance), starts))],
            ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score_texts(docs: DataFrame, training: DataFrame | Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_tokens, n_known`` (tokens seen in
    ``training``), ``train_tokens, base_score`` (add-one unigrams) and ``score``.

    ``training`` is a condition that picks rows of ``docs``, which are then read
    once for both uses, or a table of other texts. Scores are log10-probabilities. A
    null text is empty and has one token, its end. Repeated rows are scored one by
    one, very long texts are a chunk of their own, and other columns are ignored.
    An empty table gives an empty result. Without training texts, every token has
    probability one.
    """
    own = isinstance(training, Column)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                        F.col(text_col).alias("text"), F.coalesce(training if own else F.lit(False), F.lit(False)).alias("learned"))
    if not own:
        texts = texts.unionAll(training.select(F.lit(None).cast("long"), F.lit(None).cast(docs.schema[id_col].dataType),
                                               F.col(text_col), F.lit(True)))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_bits = max(_LEAST_SHARD_BITS, (n_bytes // SHARD_TEXT_BYTES).bit_length())
    answers = texts.mapInArrow(_send(shard_bits), _SENT).repartition("shard").sortWithinPartitions("shard", "kind").mapInArrow(
        _answer(shard_bits), _SENT)
    scored = StructType([StructField("doc_id", docs.schema[id_col].dataType),
                         *(StructField(name, LongType()) for name in ("n_tokens", "n_known", "train_tokens")),
                         StructField("base_score", DoubleType()), StructField("score", DoubleType())])
    return answers.repartition("chunk").sortWithinPartitions("chunk", "shard").mapInArrow(_score, scored)
