"""Near-duplicate documents by SimHash fingerprints and pivot distances.

Documents get a 64-bit fingerprint of their word shingles. Fingerprints that
differ in at most a few bits are linked, and linked documents form a component.

Search for close pairs runs over distinct fingerprints. A fingerprint is cut
into pieces; a pair within the distance must agree on some of them, so it meets
in the group of that combination. There, the distances from each fingerprint to
a table of fixed reference fingerprints (pivots) are known. By the triangle
inequality, two fingerprints that are close to each other have nearly the same
distance to every pivot. Rows are ordered by the first distance, which ends the
search early, and pairs whose distances differ too much anywhere are discarded.
Only the survivors are compared bit by bit.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from platterstat.llm.components import connected_components
from platterstat.llm.words import raw_texts
from platterstat.session import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Pivots: alternating runs of 2, 4, 8, ... bits and their mixtures.
PIVOTS = np.array([0x5555555555555555, 0x3333333333333333, 0x0F0F0F0F0F0F0F0F, 0x00FF00FF00FF00FF,
                   0x0000FFFF0000FFFF, 0x00000000FFFFFFFF, 0x6666666666666666, 0x5A5A5A5A5A5A5A5A],
                  np.uint64)
#: A group with more rows is searched as pairs of blocks of this size.
BLOCK_ROWS = 20_000


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """A bit is 1 when it is set in over half of the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        starts = [0, *ends[:len(words) - shingle].tolist()]
        hashes = [xxhash.xxh64_intdigest(joined[start:end], SEED)
                  for start, end in zip(starts, (ends[shingle - 1:] - 1).tolist())]
    ones = np.zeros(64, np.int64)
    values = np.array(hashes, np.uint64)
    for start in range(0, len(values), 1 << 16):
        bits = np.unpackbits(values[start:start + (1 << 16)].astype(">u8").view(np.uint8))
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(values)).tobytes(), "big")


@F.arrow_udf(LongType())
def text_fingerprint(texts: pa.Array, shingle: pa.Array) -> pa.Array:
    length = shingle[0].as_py() if len(shingle) else SHINGLE_WORDS
    values = [fingerprint(text, length) for text in raw_texts(texts)]
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _merging_links(rows: np.ndarray, keys: np.ndarray, sides: np.ndarray,
                   max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows of equal key, only those that join two parts not yet joined."""
    tables = np.stack([np.bitwise_count(rows ^ pivot) for pivot in PIVOTS]).astype(np.int8)
    order = np.lexsort((tables[0], keys))
    rows, keys, sides, tables = rows[order], keys[order], sides[order], tables[:, order]
    label = np.arange(len(rows))

    def root(i: int) -> int:
        while label[i] != i:
            label[i] = label[label[i]]
            i = label[i]
        return i

    found: list[tuple[int, int]] = []
    left = np.arange(len(rows) - 1)
    shift = 1
    while len(left):
        # Once a row's partner is in another group or too far from the first pivot, so are later ones.
        left = left[left + shift < len(rows)]
        right = left + shift
        near = (keys[left] == keys[right]) & (tables[0][right] - tables[0][left] <= max_bits)
        left, right = left[near], right[near]
        a, b = left, right
        for table in tables[1:]:
            close = np.abs(table[a] - table[b]) <= max_bits
            a, b = a[close], b[close]
        close = (np.bitwise_count(rows[a] ^ rows[b]) <= max_bits) & ((sides[a] != sides[b]) | (sides[a] == 2))
        a, b = a[close], b[close]
        apart = label[a] != label[b]
        for i, j in zip(a[apart].tolist(), b[apart].tolist()):
            x, y = root(i), root(j)
            if x != y:
                label[max(x, y)] = min(x, y)
                found.append((i, j))
        while (label[label] != label).any():
            label = label[label]
        shift += 1
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return rows[pairs[:, 0]], rows[pairs[:, 1]]


def _search(max_bits: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches come sorted by group; the last group of each waits for the next batch."""
        held: list[np.ndarray] = []

        def search(block: np.ndarray) -> pa.RecordBatch:
            a, b = _merging_links(block[0].view(np.uint64), block[1], block[2], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                              ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            block = np.stack([batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64)
                              for name in ("fingerprint", "key", "side")])
            last = int(np.searchsorted(block[1], block[1][-1]))
            if last or (held and held[0][1][0] != block[1][0]):
                yield search(np.concatenate([*held, block[:, :last]], axis=1))
                held = []
            held.append(block[:, last:])
        if held:
            yield search(np.concatenate(held, axis=1))

    return links


def close_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints (column
    ``fingerprint``) within ``max_bits`` of each other, directly or in steps.

    With ``max_bits + 2`` pieces, a close pair agrees on at least two. Groups
    of a combination hold few rows unless fingerprints cluster; a group above
    ``BLOCK_ROWS`` is dealt out as pairs of blocks, so no task holds it whole.
    """
    pieces = max_bits + 2
    cuts = [64 * i // pieces for i in range(pieces + 1)]
    masks = [sum(1 << bit for bit in range(cuts[i], cuts[i + 1])) for i in range(pieces)]
    signed = [(x | y) - (1 << 64) if (x | y) >> 63 else x | y for x, y in combinations(masks, 2)]
    grouped = fingerprints.select("fingerprint", F.explode(F.array(*(
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask)))
        for i, mask in enumerate(signed)))).alias("group"))
    sizes = grouped.groupBy("group").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK_ROWS)
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("blocks"))
    dealt = grouped.join(sizes, "group").withColumn("blocks", blocks).withColumn("own", own)
    # A row of block i goes to every pair of blocks that holds i; side 2 marks a block paired with itself.
    placed = dealt.select("fingerprint", "group", "own", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")).select(
        "fingerprint", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("key"),
        F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0)
        .otherwise(1).cast("long").alias("side"))
    return placed.repartition("key").sortWithinPartitions("key").mapInArrow(
        _search(max_bits), "a long, b long")


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest id among linked documents.

    A text without words, or null, has fingerprint zero and is linked like any
    other. Rows with equal texts, and repeated rows, share a component. Other
    columns are ignored; an empty table gives an empty result.
    """
    prints = checkpointed(docs.select(
        F.col(id_col).alias("doc_id"),
        text_fingerprint(F.col(text_col), F.lit(shingle)).alias("fingerprint")))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")))
    roots = connected_components(close_links(distinct.select("fingerprint"), max_bits))
    joined = checkpointed(distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "lowest", F.coalesce("root", "fingerprint").alias("root")))
    smallest = joined.groupBy("root").agg(F.min("lowest").alias("component_id"))
    members = joined.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest id.

    Rows without an id stay. Repeated rows of one id are one document and stay
    or go together. All columns stay as they are.
    """
    linked = link_documents(docs, id_col, text_col, shingle, max_bits)
    copy = f"copy_{uuid.uuid4().hex}"
    copies = linked.where("doc_id <> component_id").select(F.col("doc_id").alias(copy))
    return docs.join(copies, docs[id_col] == F.col(copy), "left_anti")
