"""Shards of limited size by extendible hashing.

A document's place follows from the hash of its id. The directory starts with
one shard; a shard above the byte limit is split on the next bit of the hash,
and so on, so only crowded parts of the directory get longer prefixes. Adding
documents later splits some shards and leaves all others as they are.

All splits are decided at once from the bytes per prefix, which are summed before
the shuffle. Where the limit is still exceeded, the rows concerned go through
another round with more bits.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterstat.session import checkpointed

SHARD_BYTES = 64 << 20
#: Bits beyond those that an even split would need, per round.
SPARE_BITS = 5
_HASH_BITS = 63
#: Low bits that keep rows with the same id apart.
_ROW_BITS = 20


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per input row: ``doc_id, n_bytes, shard``, the shard as the bits
    of its prefix (empty if everything fits one shard).

    The texts of a shard take ``shard_bytes`` at most; a larger text has a shard
    of its own. A null text takes no bytes. Repeated ids and null ids are told
    apart by row, so they can be split as well.
    """
    row = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << _ROW_BITS))
    rows = checkpointed(docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.shiftrightunsigned(F.xxhash64(id_col), 1).bitwiseAND(~((1 << _ROW_BITS) - 1)).bitwiseOR(row)
        .alias("hash")))
    placed, open_rows, bits = [], rows, 0
    while bits < _HASH_BITS:
        total, number = open_rows.agg(F.sum("n_bytes"), F.count("*")).first()
        if not number:
            break
        bits = min(_HASH_BITS, bits + math.ceil(math.log2(max(total / shard_bytes, 1))) + SPARE_BITS)
        shift = _HASH_BITS - bits
        cells = open_rows.groupBy(F.shiftright("hash", shift).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
        levels = cells.select("cell", "n_bytes", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
        crowded = levels.groupBy("depth", F.expr(f"shiftright(cell, {bits} - depth)").alias("prefix")).agg(
            F.sum("n_bytes").alias("total"), F.sum("n").alias("members")).where(
            (F.col("total") > shard_bytes) & (F.col("members") > 1))
        # A cell's shard is the child of its deepest crowded prefix.
        depths = levels.withColumn("prefix", F.expr(f"shiftright(cell, {bits} - depth)")).join(
            crowded.select("depth", "prefix", F.lit(1).alias("split")), ["depth", "prefix"], "left").groupBy(
            "cell").agg(F.coalesce(F.max(F.when(F.col("split") == 1, F.col("depth") + 1)), F.lit(0)).alias("depth"))
        found = checkpointed(open_rows.withColumn("cell", F.shiftright("hash", shift)).join(depths, "cell"))
        placed.append(found.where((F.col("depth") <= bits) | F.lit(bits == _HASH_BITS)))
        open_rows = found.where(F.col("depth") > bits).select(rows.columns)
    shards = placed[0] if placed else rows.withColumn("depth", F.lit(0))
    for more in placed[1:]:
        shards = shards.unionByName(more)
    return shards.select("doc_id", "n_bytes", F.expr(
        f"substring(lpad(bin(hash), {_HASH_BITS}, '0'), 1, depth)").alias("shard"))


def directory(assigned: DataFrame) -> DataFrame:
    """One row per shard: ``shard, depth, n_docs, n_bytes``."""
    return assigned.groupBy("shard").agg(F.count("*").alias("n_docs"), F.sum("n_bytes").alias("n_bytes")
                                         ).select("shard", F.length("shard").alias("depth"), "n_docs", "n_bytes")
