"""A Merkle tree over the rows of a dataset, with a proof for every row.

Whoever has the root can check any single row from the row and its proof, without
the dataset. Rows are the leaves of one tree per group, in order; 16 neighbours
make a node. The groups' roots are the leaves of one more tree.

A leaf's place in its group, written in base 16, is its path from the top. So the
tree is built by grouping with fewer and fewer digits, each time nesting the nodes
below as structs. This stops at blocks of 4096 nodes, whose tops are the leaves of
the next round: no row ever holds more than a block, and a large group is many
blocks. Then the nested structs are opened again from the top. Each child takes
along the digests of its siblings and of the levels above, which is its proof;
blocks get those of the levels above by grouping, not by a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platterstat.session import checkpointed

FAN_OUT_BITS = 4
BLOCK_LEVELS = 3
_BLOCK_BITS = FAN_OUT_BITS * BLOCK_LEVELS
_ROW_BITS = 33
_PATH = "array<struct<before: string, after: string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of the fields' text forms, each after its length, so that no two
    records look the same. A null field is a dash."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path of siblings."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(
        F.concat(level["before"], digest, level["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the bottom up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their tree, from 0, and the tree's ``size``.

    Sorted ranges are numbered task by task, so that a large tree is spread over
    many tasks; one row per tree and task tells what came before.
    """
    spark = rows.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = checkpointed(rows.repartitionByRange(tasks, "tree", *order).sortWithinPartitions("tree", *order)
                        .withColumn("row", F.monotonically_increasing_id()))
    task = F.shiftright("row", _ROW_BITS).alias("task")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("tree", task).agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "task", F.sum("n").over(tree).alias("size"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.withColumn("task", task).join(runs, ["tree", "task"]).withColumn(
        "place", F.col("row") + F.col("shift")).drop("task", "row", "shift", *(set(order) - {"item", "digest"}))


def _nodes_at(size: Column, level: int) -> Column:
    """How many nodes a tree of ``size`` leaves has ``level`` levels up."""
    return F.shiftright(size + ((1 << FAN_OUT_BITS * level) - 1), FAN_OUT_BITS * level)


def _blocks(nodes: DataFrame) -> DataFrame:
    """``tree, size, place, digest, children``: one row per block of ``nodes``
    (``tree, size, place, digest, item``), with the nodes nested by level."""
    digits = [F.shiftright("place", FAN_OUT_BITS * level).bitwiseAND((1 << FAN_OUT_BITS) - 1).alias(f"digit{level}")
              for level in range(BLOCK_LEVELS)]
    # All further groupings keep to the partitions of this one.
    rows = nodes.select("tree", "size", F.shiftright("place", _BLOCK_BITS).alias("block"), *digits, "digest",
                        F.col("item").alias("below")).repartition("tree", "block")
    for level in range(BLOCK_LEVELS):
        above = [f"digit{i}" for i in range(level + 1, BLOCK_LEVELS)]
        rows = rows.groupBy("tree", "size", "block", *above).agg(F.sort_array(F.collect_list(
            F.struct(F.col(f"digit{level}").alias("digit"), "digest", "below"))).alias("below"))
        joined = F.array_join(F.transform("below", lambda child: child["digest"]), "")
        # A tree that is down to one node has its root already.
        rows = rows.withColumn("digest", F.when(_nodes_at(F.col("size"), level) > 1, F.sha2(joined, 256))
                               .otherwise(F.col("below")[0]["digest"]))
    return rows.select("tree", "size", F.col("block").alias("place"), "digest", F.col("below").alias("children"))


def _opened(blocks: DataFrame) -> DataFrame:
    """``item, path`` and the columns of ``above`` for each node of the blocks
    (``size, children, above``); ``above`` has the path from the block upwards."""
    rows = blocks.select("size", "above", F.col("children").alias("below"), F.col("above.path").alias("path"))

    def side(start: Column, length: Column) -> Column:
        return F.array_join(F.transform(F.slice("below", start, length), lambda child: child["digest"]), "")

    for level in reversed(range(BLOCK_LEVELS)):
        split = F.transform("below", lambda child, i: F.struct(
            child["below"].alias("below"), side(F.lit(1), i).alias("before"),
            side(i + 2, F.size("below")).alias("after")))
        rows = rows.select("size", "above", "path", F.explode(split).alias("child")).select(
            "size", "above", F.col("child.below").alias("below"),
            F.when(_nodes_at(F.col("size"), level) > 1, F.concat(
                F.array(F.struct("child.before", "child.after")), "path")).otherwise(F.col("path")).alias("path"))
    return rows.select(F.col("below").alias("item"), "path", "above")


def _under(blocks: DataFrame, tops: DataFrame) -> DataFrame:
    """``blocks`` with what ``tops`` (``tree, place, above``) says of each."""
    nothing = F.lit(None)
    both = blocks.select("tree", "place", "size", "children", nothing.cast(tops.schema["above"].dataType).alias("above")
                         ).unionAll(tops.select("tree", "place", nothing.cast("bigint"), nothing.cast(
                             blocks.schema["children"].dataType), "above"))
    return both.groupBy("tree", "place").agg(
        F.max("size").alias("size"), F.flatten(F.collect_list("children")).alias("children"),
        F.get(F.collect_list("above"), F.lit(0)).alias("above"))


def _rounds(leaves: DataFrame, order: list[str]) -> list[DataFrame]:
    """The blocks of all trees, from the leaves up; in the last round each tree is one block."""
    nodes, rounds = _placed(leaves, order), []
    while True:
        rounds.append(checkpointed(_blocks(nodes)))
        if rounds[-1].where("place > 0").isEmpty():
            return rounds
        nodes = rounds[-1].select("tree", _nodes_at(F.col("size"), BLOCK_LEVELS).alias("size"), "place", "digest",
                                  F.struct("place").alias("item"))


def _proofs(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Open all rounds from the top; ``tops`` has ``tree, place, above`` for each tree."""
    for blocks in reversed(rounds[1:]):
        found = _opened(_under(blocks, tops).withColumn("above", F.col("above").withField(
            "tree", F.col("tree"))))
        tops = found.select("above.tree", "item.place", F.col("above").withField("path", F.col("path"))
                            .dropFields("tree").alias("above"))
    return _opened(_under(rounds[0], tops))


def prove(rows: DataFrame, digest: str, order: list[str], group: str) -> DataFrame:
    """``rows`` with their group's root ``subroot``, the ``root`` of all groups and
    the ``path`` of siblings (``before, after`` for each level) from row to root.

    ``digest`` names the column with the rows' digests. Within a group, rows stand
    in the order of the columns ``order``, nulls first; rows that are equal there
    follow their digests. Groups stand in the order of their names as bytes; rows
    without a group are the first one. Repeated rows are leaves of their own. An
    empty table has no root and gives an empty result.
    """
    # A mark before the names keeps the group without a name apart from the one with an empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    keys = [f"key{i}" for i in range(len(order))]
    leaves = rows.select(tree.alias("tree"), *(F.col(name).alias(key) for name, key in zip(order, keys)),
                         F.col(digest).alias("digest"), F.struct(*(rows[f"`{name}`"] for name in rows.columns)).alias("item"))
    groups = _rounds(leaves, [*keys, "digest"])
    whole = _rounds(groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.struct(
        F.col("tree").alias("name"), F.col("digest").alias("subroot")).alias("item")), ["name"])
    top = whole[-1].select("tree", "place", F.struct(F.array().cast(_PATH).alias("path"),
                                                     F.col("digest").alias("root")).alias("above"))
    subroots = _proofs(whole, top).select(F.col("item.name").alias("tree"), F.lit(0).cast("bigint").alias("place"), F.struct(
        "path", "above.root", "item.subroot").alias("above"))
    return _proofs(groups, subroots).select("item.*", "above.subroot", "above.root", "path")
