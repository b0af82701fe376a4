"""The prefix trie of rebuilt conversations, without building any text.

A rebuilt conversation is the first turns of a base conversation followed by the
later turns of another. Conversations with the same first turns share the nodes of
a trie, so a cache of processed prefixes needs each node once.

Every turn has a reference, a 128-bit hash of its role and text. The fingerprint
of a run of turns is the sum of ``reference * BASE**i`` modulo a prime, where i is
the turn's place. Fingerprints of runs in a row combine: the later one is
multiplied by ``BASE`` to the length of the earlier one and added. So

* each task fingerprints its own range of sorted turns, and what a long
  conversation has in earlier ranges is added afterwards;
* the prefixes of a rebuilt conversation follow from those of its two sources.

Prefixes with equal fingerprints form a node. That they are equal is checked from
the stored references: the members of a node must agree in their last turn and in
the prefix before it, and no two different turns may have the same reference. If a
check fails, all is done again with another seed.

Sums over subtrees need no walk from level to level, however long conversations
are: each conversation brings its totals to all its prefixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from platterstat.session import checkpointed, new_run_dir

PRIME = (1 << 127) - 1
BASE = 0x5BD1E9955BD1E9955BD1E9955BD1E995
#: Heads of bases are held as one list for each conversation.
MAX_HEAD_TURNS = 64
_ROW_BITS = 33
_TEXT_IDS = 500
_NODE = ["depth", "prefix"]


@lru_cache(1 << 16)
def _power(length: int) -> int:
    return pow(BASE, length, PRIME)


def _number(data: bytes | None) -> int:
    return int.from_bytes(data or b"", "little")


def _columns(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _batch(rows: list[tuple], like: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, (_, kind) in enumerate(like)],
                                      [name for name, _ in like])


_PREFIX = [("task", pa.int64()), ("conv_id", pa.int64()), ("place", pa.int64()), ("prefix", pa.binary()),
           ("turn_ref", pa.binary()), ("n_bytes", pa.int64()), ("upto", pa.int64())]
_PREFIX_SQL = "task long, conv_id long, place long, prefix binary, turn_ref binary, n_bytes long, upto long"


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns with their place, prefix and bytes so far, as far as this task knows."""
    last, place, prefix, upto = None, 0, 0, 0
    for batch in batches:
        rows = []
        for task, conv, ref, size in _columns(batch):
            if conv != last:
                last, place, prefix, upto = conv, 0, 0, 0
            prefix = (prefix + _number(ref) * _power(place)) % PRIME
            place, upto = place + 1, upto + size
            rows.append((task, conv, place, prefix.to_bytes(16, "little"), ref, size, upto))
        yield _batch(rows, _PREFIX)


def _continued(ends: list[tuple]) -> dict[int, tuple[int, int, int, int]]:
    """For each task whose first conversation began earlier: that conversation, and
    its turns, fingerprint and bytes so far. ``ends`` has one row per task."""
    found, held = {}, None
    for task, first, last, place, prefix, upto in sorted(ends):
        so_far = (place, _number(prefix), upto)
        if held and held[0] == first:
            found[task] = held
            if last == first:
                so_far = (held[1] + place, (held[2] + _power(held[1]) * so_far[1]) % PRIME, held[3] + upto)
        held = (last, *so_far)
    return found


def _whole(started: dict[int, tuple[int, int, int, int]]):
    """Add what came in earlier tasks to the prefixes of a task's first conversation."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not started.keys() & set(batch.column("task").unique().to_pylist()):
                yield batch
                continue
            rows = []
            for task, conv, place, prefix, ref, size, upto in _columns(batch):
                before = started.get(task)
                if before and before[0] == conv:
                    prefix = ((before[2] + _power(before[1]) * _number(prefix)) % PRIME).to_bytes(16, "little")
                    place, upto = place + before[1], upto + before[3]
                rows.append((task, conv, place, prefix, ref, size, upto))
            yield _batch(rows, _PREFIX)

    return whole


def _turn_ref(role: Column, text: Column, seed: int) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(F.xxhash64(F.lit(2 * seed + half), role, text)), 16, "0") for half in (0, 1))))


def turn_prefixes(turns: DataFrame, seed: int = 0) -> DataFrame:
    """For each turn of ``turns`` (``conv_id, turn, role, text``): its place in the
    conversation from 1, the fingerprint of the turns so far, and their bytes."""
    spark = turns.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Ranges are cut at the start of the texts, so that no long text is a bound.
    start = F.substring(F.concat("role", F.lit("\0"), "text"), 1, 64)
    folder = new_run_dir(spark, "conversation_trie")
    turns.repartitionByRange(tasks, F.col("conv_id"), F.col("turn"), start).sortWithinPartitions(
        "conv_id", "turn", "role", "text").select(
        F.spark_partition_id().cast("long").alias("task"), "conv_id", _turn_ref(F.col("role"), F.col("text"), seed).alias("ref"),
        F.octet_length("text").cast("long").alias("size")).mapInArrow(_running, _PREFIX_SQL).write.parquet(folder)
    stored = spark.read.parquet(folder)
    last = F.struct("conv_id", "place", "prefix", "upto")
    ends = stored.groupBy("task").agg(F.min("conv_id").alias("first"), F.max(last).alias("last")).select("task", "first", "last.*")
    return stored.mapInArrow(_whole(_continued([tuple(row) for row in ends.collect()])), _PREFIX_SQL).drop("task")


_MEMBER = [("depth", pa.int64()), ("prefix", pa.binary()), ("parent", pa.binary())]


@F.arrow_udf(StructType([StructField("depth", LongType()), StructField("prefix", BinaryType()),
                         StructField("parent", BinaryType())]))
def _rebuilt(places: pa.Array, prefixes: pa.Array, refs: pa.Array, skipped: pa.Array, own: pa.Array,
             head: pa.Array, base: pa.Array) -> pa.Array:
    """A turn's prefix after the conversation's first ``skipped`` turns gave way to
    ``head`` turns of its base; ``own`` and ``base`` are the fingerprints of these."""
    rows = []
    for place, prefix, ref, skip, old, length, new in zip(*(
            column.to_pylist() for column in (places, prefixes, refs, skipped, own, head, base))):
        depth = place - skip + length
        moved = (_number(prefix) - _number(old)) * _power(length - skip)
        whole = (_number(new) + moved) % PRIME
        parent = (whole - _number(ref) * _power(depth - 1)) % PRIME
        rows.append((depth, whole.to_bytes(16, "little"), parent.to_bytes(16, "little")))
    batch = _batch(rows, _MEMBER)
    return pa.StructArray.from_arrays(batch.columns, batch.schema.names)


def _members(prefixes: DataFrame, base_of: Column, head_of: Column, max_head: int) -> DataFrame:
    """A row for each rebuilt conversation and each of its prefixes, the empty one too."""
    step = F.struct("place", "prefix", "turn_ref", "n_bytes", "upto")
    sources = checkpointed(prefixes.groupBy("conv_id").agg(
        F.max("place").alias("n_turns"), F.max("upto").alias("total"),
        F.sort_array(F.collect_list(F.when(F.col("place") <= max_head, step))).alias("head")))
    bases = sources.select(F.col("conv_id").alias("base_id"), F.col("head").alias("base_head"))
    plans = sources.withColumn("base_id", base_of).withColumn("h", head_of).join(bases, "base_id", "left").withColumn(
        "base_head", F.coalesce(F.slice("base_head", 1, F.col("h").cast("int")), F.array().cast(sources.schema["head"].dataType)))
    empty = F.lit(b"")
    base, own = F.element_at("base_head", -1), F.get("head", F.col("h").cast("int") - 1)
    longer = F.col("n_turns") > F.col("h")
    plans = checkpointed(plans.select(
        "conv_id", "h", "base_head", F.size("base_head").cast("long").alias("taken"), longer.alias("longer"),
        F.when(F.size("base_head") > 0, base["prefix"]).otherwise(empty).alias("base"),
        F.when(longer & (F.col("h") > 0), own["prefix"]).otherwise(empty).alias("own"),
        F.when(F.size("base_head") > 0, base["upto"]).otherwise(0).alias("base_upto"),
        F.when(longer & (F.col("h") > 0), own["upto"]).otherwise(0).alias("own_upto"), "total", "n_turns").select(
        "*", (F.col("taken") + F.when(F.col("longer"), F.col("n_turns") - F.col("h")).otherwise(0)).alias("length"),
        (F.col("base_upto") + F.when(F.col("longer"), F.col("total") - F.col("own_upto")).otherwise(0)).alias("all_bytes")))
    common = ["conv_id", "length", "all_bytes"]
    roots = plans.select(*common, F.lit(0).cast("long").alias("depth"), F.lit(bytes(16)).alias("prefix"),
                         F.lit(None).cast("binary").alias("parent"), F.lit(None).cast("binary").alias("turn_ref"),
                         F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("upto"))
    heads = plans.select(*common, F.posexplode("base_head").alias("i", "step"), "base_head").select(
        *common, "step.place", "step.prefix",
        F.coalesce(F.get("base_head", F.col("i") - 1)["prefix"], F.lit(bytes(16))).alias("parent"),
        "step.turn_ref", "step.n_bytes", "step.upto")
    moved = _rebuilt("place", "prefix", "turn_ref", "h", "own", "taken", "base")
    tails = prefixes.where(F.col("place") > head_of).join(
        plans.select(*common, "h", "own", "taken", "base", "own_upto", "base_upto"), "conv_id").select(
        *common, moved.alias("moved"), "turn_ref", "n_bytes", (F.col("upto") - F.col("own_upto") + F.col("base_upto")).alias("upto"))
    return roots.unionAll(heads).unionAll(tails.select(
        *common, "moved.depth", "moved.prefix", "moved.parent", "turn_ref", "n_bytes", "upto"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ``depth, prefix, conv_id`` as texts of up to ``_TEXT_IDS`` ids each."""
    kinds = [("depth", pa.int64()), ("prefix", pa.binary()), ("first", pa.int64()), ("ids", pa.string())]
    node, ids = None, []
    for batch in batches:
        rows = []
        for depth, prefix, conv in _columns(batch):
            if ids and ((depth, prefix) != node or len(ids) == _TEXT_IDS):
                rows.append((*node, ids[0], ",".join(map(str, ids))))
                ids = []
            node = depth, prefix
            ids.append(conv)
        yield _batch(rows, kinds)
    if ids:
        yield _batch([(*node, ids[0], ",".join(map(str, ids)))], kinds)


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's texts in a row; no text but the present one is held."""
    kinds = [("depth", pa.int64()), ("prefix", pa.binary()), ("ends_sha256", pa.string())]
    node, digest = None, None
    for batch in batches:
        rows = []
        for depth, prefix, _, ids in _columns(batch):
            if (depth, prefix) == node:
                digest.update(b",")
            else:
                if node:
                    rows.append((*node, digest.hexdigest()))
                node, digest = (depth, prefix), hashlib.sha256()
            digest.update(ids.encode())
        yield _batch(rows, kinds)
    if node:
        yield _batch([(*node, digest.hexdigest())], kinds)


def _ends(members: DataFrame) -> DataFrame:
    """Per node at which conversations end, the digest of their ids in order."""
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*_NODE, "conv_id"]
    texts = members.where("depth = length").select(*keys).repartitionByRange(tasks, *keys).sortWithinPartitions(
        *keys).mapInArrow(_joined_ids, "depth long, prefix binary, first long, ids string")
    return texts.repartition(*_NODE).sortWithinPartitions(*_NODE, "first").mapInArrow(
        _hashed_ids, "depth long, prefix binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, base_of: Column, head_of: Column, max_head: int = MAX_HEAD_TURNS) -> DataFrame:
    """One row per node of the trie of rebuilt conversations.

    ``turns`` has ``conv_id, turn, role, text``. Conversation ``conv_id`` is
    rebuilt from the first ``head_of`` turns (at most ``max_head``) of conversation
    ``base_of``, both columns over ``conv_id``, and its own turns after as many. A
    base that is missing gives no turns.

    A node is a distinct sequence of first turns; the root is the empty one:
    ``conv_id`` (the smallest one that begins so) and ``depth`` name it,
    ``parent_conv_id`` is its parent's. ``n_convs`` counts the conversations that
    begin so, ``n_children`` the nodes below, ``n_leaves`` the childless nodes of
    the subtree, ``saved_tokens`` the bytes of turns in the subtree that needn't be
    processed again. ``ends_sha256`` is the digest of the ids that end here.

    Turns are ordered by number, those without one first, then by role and text; a
    null role or text is empty. Repeated rows are turns of their own. Rows without
    a ``conv_id`` belong to no conversation and are left out, other columns are
    ignored, and an empty table has no nodes.
    """
    spark = turns.sparkSession
    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    for seed in count():
        seen = turns.select(_turn_ref(F.col("role"), F.col("text"), seed).alias("ref"), "role", "text").distinct()
        if not seen.groupBy("ref").count().where("count > 1").isEmpty():
            continue
        folder = new_run_dir(spark, "conversation_trie")
        _members(turn_prefixes(turns, seed), base_of, head_of, max_head).write.parquet(folder)
        members = spark.read.parquet(folder)
        # Each conversation stands for the nodes of which it is the smallest member: its last ones, if any.
        last_step = F.struct("parent", "turn_ref")
        nodes = checkpointed(members.groupBy(*_NODE).agg(
            F.min("conv_id").alias("conv_id"), (F.count("*") == F.count_if(F.col("depth") == F.col("length"))).alias("leaf"),
            F.min(F.col("upto") - F.col("n_bytes")).alias("before"),
            (F.min(last_step) == F.max(last_step)).alias("same")))
        if nodes.where("NOT same").isEmpty():
            break
    stands_for = nodes.groupBy("conv_id").agg(F.min("before").alias("skipped"), F.max("leaf").cast("long").alias("leaves"))
    # Bytes of a subtree's distinct nodes: what its conversations stand for, less what the smallest has above.
    own_bytes = F.coalesce(F.col("all_bytes") - F.col("skipped"), F.lit(0))
    before = F.col("upto") - F.col("n_bytes")
    full = checkpointed(members.join(stands_for, "conv_id", "left").groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"), F.count("*").alias("n_convs"),
        F.sum("leaves").alias("n_leaves"),
        (F.sum(F.col("all_bytes") - before) - F.sum(own_bytes) - F.min(F.struct("conv_id", "skipped"))["skipped"]
         + F.min(before)).alias("saved_tokens")))
    up = F.col("depth") - 1
    children = full.groupBy(up.alias("depth"), F.col("parent").alias("prefix")).agg(F.count("*").alias("n_children"))
    parents = full.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"),
                          F.col("conv_id").alias("parent_conv_id"))
    return full.join(children, _NODE, "left").join(_ends(members), _NODE, "left").join(
        parents, ["depth", "parent"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
