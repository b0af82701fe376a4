"""Searches, revisits and shards against plain loops over all rows; texts and captures are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

from platterstat.llm import decontaminate, extendible_shards, quality_rules, revisits


def test_revisits_look_back_over_many_ranges(spark):
    draw = random.Random(5)
    start = datetime(2025, 1, 1)
    rows = []
    for i in range(3000):
        # One page holds most captures; full responses are rare, so the last one often lies ranges back.
        page = "a.example/p" if draw.random() < 0.8 else f"b.example/{draw.randint(0, 20)}"
        status = 200 if draw.random() < 0.01 else 304
        rows.append((i, f"https://{page}", start + timedelta(minutes=draw.randint(0, 2000)), status,
                     {"etag": str(draw.randint(0, 1))}))
    last, want = {}, {}
    for i, url, _, status, headers in sorted(rows, key=lambda row: (row[2], row[0])):
        if status == 200:
            last[url] = (i, headers["etag"])
        else:
            found = last.get(url)
            state = "no earlier response" if not found else "resolved" if found[1] == headers["etag"] else "changed"
            want[i] = (state, found and found[0])
    captures = spark.createDataFrame(
        rows, "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # small ranges stay apart, as large ones would
    try:
        got = {row["record_id"]: (row["state"], row["response_id"])
               for row in revisits.resolve_revisits(captures).collect()}
    finally:
        spark.conf.set(setting, before)
    assert got == want


def test_shards_split_only_where_the_limit_asks_for_it(spark):
    draw = random.Random(8)
    sizes = {i: draw.choice([0, 10, 100, 900]) for i in range(800)}
    docs = spark.createDataFrame([(i, "x" * n) for i, n in sizes.items()], "doc_id long, text string")
    shard_of = {row["doc_id"]: row["shard"] for row in extendible_shards.assign_shards(docs, shard_bytes=2000).collect()}
    assert shard_of.keys() == sizes.keys()
    under = defaultdict(list)
    for doc, shard in shard_of.items():
        for depth in range(len(shard) + 1):
            under[shard[:depth]].append(sizes[doc])
    for shard in set(shard_of.values()):
        assert sum(under[shard]) <= 2000 or len(under[shard]) == 1
        assert not shard or sum(under[shard[:-1]]) > 2000


def test_every_item_that_stands_in_a_text_is_found(spark):
    draw = random.Random(2)
    words = [f"{a}{b}" for a in ("lo", "ni", "tar", "ves", "um", "pok") for b in ("a", "end", "is", "or", "ut", "y")]

    def some(n):
        return " ".join(draw.choices(words, k=n))

    items = [(i, f"{some(draw.randint(8, 30))}? {some(draw.randint(1, 12))}.") for i in range(150)]
    docs = []
    for i in range(120):
        parts = [some(draw.randint(0, 300))]
        for _, item in draw.sample(items, draw.choice([0, 0, 1, 3])):
            parts += [item.upper() if i % 2 else item, some(draw.randint(0, 200))]
        docs.append((i, "\n".join(parts)))
    plain = {key: " " + b" ".join(decontaminate.terms(text.encode())).decode() + " "
             for key, text in [*((("doc", i), t) for i, t in docs), *((("item", i), t) for i, t in items)]}
    want = {(d, i) for d, _ in docs for i, _ in items if plain["item", i] in plain["doc", d]}
    found = decontaminate.find_contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id long, text string"))
    assert len(want) > 50
    assert {(row["doc_id"], row["item_id"]) for row in found.collect()} == want


def test_symbols_are_counted_and_failed_texts_go(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    texts = [f"# {plain} * 5 $ & 7 % |<>|", plain, "#" * 70, "loop the loop " * 40, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'host' AS source")
    rows = {row["doc_id"]: row for row in quality_rules.judge_documents(docs).collect()}
    assert [rows[i]["n_symbols"] for i in range(6)] == [9, 0, 70, 0, 0, 0]
    assert all(rows[i]["base_failed"] and not rows[i]["kept"] for i in (2, 3, 4, 5))
    assert not rows[0]["base_failed"] and not rows[1]["base_failed"]
