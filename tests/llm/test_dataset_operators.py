"""Manifest, conversation trie and exact matches against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from platterstat.llm import conversation_trie, exact_matches, merkle_manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_of(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and paths of a tree in which 16 neighbours make a node."""
    paths: list[list[tuple[str, str]]] = [[] for _ in leaves]
    level = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(level) > 1:
        runs = [level[start:start + 16] for start in range(0, len(level), 16)]
        for run in runs:
            for i, (_, members) in enumerate(run):
                for member in members:
                    paths[member].append(("".join(h for h, _ in run[:i]), "".join(h for h, _ in run[i + 1:])))
        level = [(sha(*(h for h, _ in run)), [m for _, members in run for m in members]) for run in runs]
    return level[0][0], paths


def test_manifest_equals_a_tree_built_row_by_row(spark):
    # One group of several blocks, an unnamed one, an empty name, a lone row; repeated and missing ids.
    rows = [(i, "big", f"made-up text {i}") for i in range(4500)]
    rows += [(i, None, None if i % 3 else "é") for i in range(20)] + [(7, "", "x"), (7, "", "x"), (None, "", "y"), (None, "", "x")]
    rows += [(1, "one", "word " * 50_000)]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "id long, host string, text string, root string").repartition(5)
    leaf = merkle_manifest.record_digest(F.col("id"), F.col("text"))
    found = merkle_manifest.prove(docs.select("id", "host", leaf.alias("leaf")), "leaf", ["id"], "host")
    found = found.select("id", "leaf", "host", "subroot", "root", merkle_manifest.path_digest(F.col("path")).alias("proof"),
                         merkle_manifest.fold(F.col("leaf"), F.col("path")).alias("folded")).collect()

    def field(value: object) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = defaultdict(list)
    for i, host, text in rows:
        groups[host].append((i is not None, i or 0, sha(field(i), field(text))))
    hosts = sorted(groups, key=lambda host: (host is not None, host or ""))
    trees = [tree_of([leaf for *_, leaf in sorted(groups[host])]) for host in hosts]
    root, tops = tree_of([subroot for subroot, _ in trees])
    expected = Counter()
    for host, (subroot, paths), top in zip(hosts, trees, tops):
        for (known, i, leaf), path in zip(sorted(groups[host]), paths):
            expected[(i if known else None, leaf, host, subroot, root, sha(*(b + a for b, a in path + top)))] += 1
    assert Counter(tuple(row)[:6] for row in found) == expected
    assert all(row["folded"] == root for row in found)


def test_changed_row_does_not_lead_to_the_root(spark):
    rows = spark.range(40).select("id", F.lit("a").alias("host"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    proved = merkle_manifest.prove(rows, "leaf", ["id"], "host")
    changed = F.when(F.col("id") == 3, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf"))
    wrong = proved.where(merkle_manifest.fold(changed, F.col("path")) != F.col("root")).collect()
    assert [row["id"] for row in wrong] == [3]


def test_manifest_of_an_empty_table_is_empty(spark):
    rows = spark.createDataFrame([], "id long, host string, leaf string")
    assert merkle_manifest.prove(rows, "leaf", ["id"], "host").collect() == []


def expected_trie(turns: list[tuple], head: int) -> set[tuple]:
    """Nodes of conversations rebuilt from whole texts."""
    told = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            told[conv].append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    told = {conv: [turn[2:] for turn in sorted(found)] for conv, found in told.items()}
    built = {conv: (*told.get(conv - conv % 3, [])[:head], *own[head:]) for conv, own in told.items()}
    members = defaultdict(list)
    for conv, found in built.items():
        for depth in range(len(found) + 1):
            members[found[:depth]].append(conv)
    below = defaultdict(list)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in below[node]) or 1
        saved[node] = ((len(members[node]) - 1) * len(node[-1][1]) if node else 0) + sum(saved[child] for child in below[node])
    return {(min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(below[node]), leaves[node],
             saved[node], sha(",".join(str(conv) for conv in sorted(found) if len(built[conv]) == len(node))))
            for node, found in members.items()}


def test_trie_equals_one_built_from_whole_texts(spark):
    # Made-up chat turns: few different ones, so that prefixes are shared; one conversation spans many tasks.
    draw = random.Random(5)
    turns = [(conv, turn, draw.choice(["user", "assistant"]), draw.choice(["hi", "ok then", "é"]))
             for conv in range(60) if conv % 9 for turn in range(draw.randint(1, 5))]
    turns += [(100, turn, "user", f"turn {turn % 7}") for turn in range(900)] + [(101, turn, "user", f"turn {turn % 7}") for turn in range(600)]
    turns += [(4, 0, None, None), (4, None, "user", "again"), (4, None, "user", "again"), (5, 1, "user", "b" * 100_000),
              (None, 1, "user", "nobody's"), (-5, 0, "user", "hi"), (200, 0, None, "alone")]
    table = spark.createDataFrame([(*turn, "clash") for turn in turns], "conv_id long, turn long, role string, text string, depth string")
    for head in (0, 2, 7):
        found = conversation_trie.prefix_trie(table.repartition(4), F.expr("conv_id - pmod(conv_id, 3)"), F.lit(head))
        rows = [tuple(row) for row in found.collect()]
        assert len(rows) == len(set(rows))
        assert set(rows) == expected_trie(turns, head)


def test_trie_of_an_empty_table_is_empty(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.prefix_trie(turns, F.col("conv_id"), F.lit(1)).collect() == []


def expected_matches(vectors: list[tuple], queries: list[tuple], k: int) -> Counter:
    def usable(rows: list[tuple]) -> list[tuple]:
        return [(i, v) for i, v in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]

    found = Counter()
    for query, own in usable(queries):
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(own, v)), i) for i, v in usable(vectors) if i != query)
        found.update((query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1))
    return found


def test_matches_equal_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(exact_matches, "BLOCK_ROWS", 40)
    draw = random.Random(1)
    vectors = [(i, [float(draw.randint(-900, 900)) for _ in range(6)]) for i in range(150)]
    # Many equal vectors, repeated rows, and rows that take no part.
    vectors += [(i, [900.0] * 6) for i in range(300, 420)] + [(7, [5.0] * 6)] * 2 + [(500, [800.0] * 3), (501, [])]
    vectors += [(600, None), (None, [900.0] * 6), (601, [None] + [900.0] * 5), (602, [float("nan")] * 6), (603, [float("inf")] * 6)]
    table = spark.createDataFrame([(*row, 1) for row in vectors], "id long, v array<double>, score int").repartition(3)
    queries = [row for row in vectors if row[0] is None or row[0] % 10 == 0 or row[0] == 7]
    asked = spark.createDataFrame(queries, "id long, v array<double>")
    for k in (1, 12, 1000):
        found = exact_matches.best_matches(asked, table, k, "id", "v").collect()
        assert Counter(tuple(row) for row in found) == expected_matches(vectors, queries, k)


def test_matches_need_rows_on_both_sides(spark):
    some, none = (spark.createDataFrame(rows, "id long, v array<double>") for rows in ([(1, [1.0])], []))
    for queries, candidates in ((some, none), (none, some), (some, some)):
        assert exact_matches.best_matches(queries, candidates, 3, "id", "v").collect() == []
