"""Byte-level BPE encoding and decoding with a given rank table.

Texts are split into pieces by a pattern, and each piece is merged on its own:
starting from single bytes, the neighbours whose joined bytes have the lowest
rank become one token, until no neighbours can be joined.

Words repeat a lot, so the merging runs once per distinct piece. The most
frequent words are counted over the whole corpus, and their pieces are merged by
a fold of Spark's higher-order functions over their bytes. The rank table stands
in the query as a literal. The resulting dictionary has a fixed size and goes to
every task. Rarer words are merged where they occur, by the tokenizer library.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructField, StructType

from platterstat.session import checkpointed

PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_SPLIT = regex.compile(PATTERN)
_WIDE_SPACE, _LOOSE_SPACE = regex.compile(r"\s "), regex.compile(r"(?<=\S) ")
#: Parts merged once for all tasks; an entry takes about 200 bytes in each worker.
DICTIONARY_PARTS = 100_000
#: Longer pieces are left to the tokenizer library, as a fold visits every byte for every merge.
MAX_FOLDED_BYTES = 32
#: Distinct parts counted in a task before it passes the counts on.
_COUNTED_PARTS = 250_000
#: Rarer parts whose tokens a task remembers.
_REMEMBERED_PARTS = 50_000
#: Texts encoded before a task passes them on.
_SLICE_BYTES = 8 << 20
_RANK_BITS = 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 text and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks_path() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _numbers(values: np.ndarray) -> Column:
    """A literal array: Spark folds the parsing of a constant text once."""
    return F.split(F.lit(",".join(map(str, values.tolist()))), ",").cast("array<bigint>")


def merge_rank(ranks: dict[bytes, int]):
    """A function of two token columns that gives the rank of their joined
    bytes, or null.

    All pairs of tokens that form a token share one literal array: a pair's
    place is the first token's offset plus the second token. Offsets are drawn
    until a token's pairs fall on free places.
    """
    pairs: dict[int, dict[int, int]] = defaultdict(dict)
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs[left][right] = rank
    span = max(ranks.values()) + 1
    size = 4 * span + 4 * sum(map(len, pairs.values()))
    offsets, places = np.zeros(span, np.int64), np.zeros(size + span, np.int64)
    draw = np.random.default_rng(0)
    for left, joined in sorted(pairs.items(), key=lambda item: -len(item[1])):
        rights = np.fromiter(joined, np.int64)
        while places[rights + offsets[left]].any():
            offsets[left] = draw.integers(size)
        places[rights + offsets[left]] = [left << _RANK_BITS | rank for rank in joined.values()]
    offset_of, place_of = _numbers(offsets), _numbers(places)

    def rank(left: Column, right: Column) -> Column:
        place = F.get(place_of, (F.get(offset_of, left) + right).cast("int"))
        return _let(place, lambda found: F.when(F.shiftright(found, _RANK_BITS) == left,
                                                found.bitwiseAND((1 << _RANK_BITS) - 1)))

    return rank


def fold_merges(tokens: Column, ranks: dict[bytes, int]) -> Column:
    """The tokens left after all merges, from an array of single-byte tokens."""
    rank = merge_rank(ranks)

    def merge_lowest(ids: Column, found: Column) -> Column:
        lowest = F.array_position(found, F.array_min(found)).cast("int")
        return _let(lowest, lambda at: F.when(at.isNull(), ids).otherwise(
            F.concat(F.slice(ids, 1, at - 1), F.slice(found, at, 1),
                     F.slice(ids, at + 2, F.size(ids)))))

    def step(ids: Column, _: Column) -> Column:
        neighbours = F.zip_with(F.slice(ids, 1, F.size(ids) - 1), F.slice(ids, 2, F.size(ids)), rank)
        return _let(F.when(F.size(ids) > 1, neighbours).otherwise(F.array().cast("array<bigint>")),
                    lambda found: merge_lowest(ids, found))

    return F.aggregate(F.sequence(F.lit(1), F.size(tokens)), tokens, step)


def spaced_parts(text: str) -> tuple[str, list[str]]:
    """The text up to its first splitting space, and the parts after each one.

    A space after a character other than white space always begins a piece. So
    a part has the same pieces wherever it stands.
    """
    first, *parts = _LOOSE_SPACE.split(text) if _WIDE_SPACE.search(text) else text.split(" ")
    return first, parts


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                           pa.array(list(counts.values()), pa.int64())], ["part", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update(spaced_parts(text or "")[1])
        if len(counts) > _COUNTED_PARTS:
            yield counted(counts)
            counts = Counter()
    yield counted(counts)


@F.arrow_udf(ArrayType(StringType()))
def _pieces(parts: pa.Array) -> pa.Array:
    return pa.array([_SPLIT.findall(" " + part) for part in parts.to_pylist()], pa.list_(pa.string()))


def part_dictionary(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text",
                    size: int = DICTIONARY_PARTS) -> dict[str, bytes]:
    """The most frequent parts and the tokens of each after a space, four bytes
    a token. Only distinct pieces are merged."""
    byte_token = _numbers(np.array([ranks[bytes([value])] for value in range(256)]))
    common = checkpointed(docs.select(F.col(text_col)).mapInArrow(_count_parts, "part string, n long").where(
        F.octet_length("part") < MAX_FOLDED_BYTES).groupBy("part").agg(F.sum("n").alias("n")).orderBy(
        F.desc("n"), "part").limit(size).select("part", _pieces("part").alias("pieces")))
    codes = F.transform(F.sequence(F.lit(1), F.octet_length("piece")), lambda i: F.get(
        byte_token, F.conv(F.hex(F.substring(F.encode("piece", "UTF-8"), i, F.lit(1))), 16, 10).cast("int")))
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    # Written first, so that the large literal stands in a plan without shuffles, which isn't planned again.
    pieces = checkpointed(common.select(F.explode("pieces").alias("piece")).distinct().repartition(tasks, "piece"))
    merged = pieces.select("piece", fold_merges(codes, ranks).alias("ids")).toArrow()
    ids = merged.column("ids").combine_chunks()
    offsets, flat = ids.offsets.to_pylist(), ids.values.to_numpy(zero_copy_only=False).astype("<u4")
    # A piece that is a token stays whole, whatever its merges would lead to.
    tokens = {piece: (flat[start:end] if (whole := ranks.get(piece.encode())) is None
                      else np.array([whole], "<u4")).tobytes()
              for piece, start, end in zip(merged.column("piece").to_pylist(), offsets, offsets[1:])}
    parts = common.toArrow()
    return {part: b"".join([tokens[piece] for piece in pieces]) for part, pieces
            in zip(parts.column("part").to_pylist(), parts.column("pieces").to_pylist()) if pieces}


def _coder(shared: Broadcast):
    """Rows ``doc_id, text`` to ``doc_id, ids, decoded``, one slice of texts at a time."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ranks = shared.value
        pieces = {rank: token for token, rank in ranks.items()}
        encode_ordinary = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                            special_tokens={}).encode_ordinary

        def tokens(text: str) -> bytes:
            return array("I", encode_ordinary(text)).tobytes()

        remembered = lru_cache(_REMEMBERED_PARTS)(lambda part: tokens(" " + part))

        def rare(part: str) -> bytes:
            # Long parts seldom return, and would fill the memory.
            return remembered(part) if len(part) < MAX_FOLDED_BYTES else tokens(" " + part)

        def coded(part: pa.RecordBatch) -> pa.RecordBatch:
            rows, decoded = [], []
            for text in part.column("text"):
                first, parts = spaced_parts(text.as_py() or "")
                rows.append(tokens(first) + b"".join([known.get(part) or rare(part) for part in parts]))
                decoded.append(b"".join(map(pieces.__getitem__, array("I", rows[-1]))))
            ends = np.cumsum([0, *map(len, rows)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), "<i4")))
            return pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pa.array(decoded, pa.binary())],
                                              ["doc_id", "ids", "decoded"])

        for batch in batches:
            size = max(1, len(batch) * _SLICE_BYTES // max(batch.nbytes, 1))
            for start in range(0, len(batch), size):
                yield coded(batch.slice(start, size))

    return code


def tokenize(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, ids, decoded`` (the bytes that the ids
    stand for, equal to the text's).

    A null text counts as empty and has no tokens; special tokens in a text are
    ordinary text. Repeated rows are encoded one by one, other columns are ignored,
    and an empty table gives an empty result. The dictionary of frequent parts is
    built from ``docs`` when this is called.
    """
    ranks = read_ranks(ranks_path or default_ranks_path())
    shared = docs.sparkSession.sparkContext.broadcast((part_dictionary(docs, ranks, text_col), ranks))
    coded = StructType([StructField("doc_id", docs.schema[id_col].dataType), StructField("ids", ArrayType(IntegerType())),
                        StructField("decoded", BinaryType())])
    # Both ways in one function, so that a task needs one Python process.
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(_coder(shared), coded)
