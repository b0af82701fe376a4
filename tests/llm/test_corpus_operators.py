"""Corpus operators against brute force on small invented texts, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from platterstat.llm import (
    byte_bpe,
    components,
    decontaminate,
    extendible_shards,
    language_id,
    license_scan,
    ngram_trie,
    quality_rules,
    revisits,
    simhash_links,
    substring_dedup,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, anchor string"


def invented_texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, periodic and odd ones."""
    draw = random.Random(3)
    words = [a + b for a in ("ta", "ri", "mo", "ke", "su") for b in ("n", "la", "pe", "dor", "")]
    plain = [" ".join(draw.choices(words, k=draw.randint(40, 120))) for _ in range(25)]
    passage = " ".join(draw.choices(words, k=60))
    return [*plain, plain[0], plain[1] + " more", passage, "Before. " + passage + " after", passage + "\n" + passage,
            " ".join(["on", "and"] * 40), "x " * 30, None, "", " \t\n", "é ñ  two\x1c spaces ", "a" * 3000, plain[0]]


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, None, None if i == 3 else f"host{i % 2}", None, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return (text or "").encode().split()


def test_quality_measures_and_verdicts(docs, texts):
    rows = {row["doc_id"]: row for row in quality_rules.judge_documents(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = words_of(text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if counts[window] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        assert (rows[i]["n_words"], rows[i]["n_repeat_words"]) == (len(words), len(repeated))
        assert rows[i]["word_chars"] == sum(len(word.decode()) for word in words)
        assert rows[i]["n_dup_lines"] == len(lines) - len(set(lines))
        assert rows[i]["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_bad_host_goes_and_small_host_is_shrunk(spark):
    good, bad = " ".join(f"word{i}" for i in range(60)), "too short"
    rows = ([(i, good, None, f"fine{i % 9}", None, "") for i in range(900)]
            + [(1000 + i, bad if i else good, None, "spam", None, "") for i in range(200)]
            + [(2000 + i, bad if i else good, None, "tiny", None, "") for i in range(2)])
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {row["doc_id"] for row in quality_rules.drop_rejected(docs).collect()}
    assert kept == {*range(900), 2000}


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 103), (103, 101)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert dict(found.collect()) == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 103: 100}


def test_near_duplicate_components(docs, texts):
    def print_of(text):
        words = [word.decode() for word in (text or "").encode().lower().split()]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [print_of(text) for text in texts]
    lowest = list(range(len(texts)))
    for _ in texts:
        lowest = [min(lowest[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3)
                  for i in range(len(texts))]
    found = {row[0]: (row[1] % 2**64, row[2]) for row in simhash_links.link_documents(docs).collect()}
    assert found == {i: (prints[i], lowest[i]) for i in range(len(texts))}
    assert {row["doc_id"] for row in simhash_links.keep_one_each(docs).collect()} == set(lowest)


def test_close_fingerprints_in_crowded_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash_links, "BLOCK_ROWS", 40)
    draw = random.Random(5)
    prints = {draw.getrandbits(24) << 8 | 1 for _ in range(150)}
    prints |= {p ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for p in list(prints)[:80]}
    signed = sorted(p - 2**64 if p >> 63 else p for p in prints)
    links = simhash_links.close_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    assert all(((a ^ b) % 2**64).bit_count() <= 3 for a, b in links)

    def parts(pairs):
        root = {p: p for p in signed}

        def top(p):
            while root[p] != p:
                p = root[p]
            return p

        for a, b in pairs:
            root[max(top(a), top(b))] = min(top(a), top(b))
        return {p: top(p) for p in signed}

    assert parts(links) == parts((a, b) for a in signed for b in signed if ((a ^ b) % 2**64).bit_count() <= 3)


@pytest.mark.parametrize("limit", [20_000, 1])
def test_repeated_passages(docs, texts, limit, monkeypatch):
    monkeypatch.setattr(substring_dedup, "GROUP_SUFFIXES", limit)
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = words_of(text)
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        kept = b" ".join(word for k, word in enumerate(words) if k not in gone).decode()
        expected[i] = (len(words), len(gone), kept)
    found = {row[0]: tuple(row)[1:] for row in substring_dedup.remove_repeats(docs).collect()}
    assert found == expected
    changed = {row["doc_id"]: row for row in substring_dedup.drop_repeats(docs).collect()}
    assert all(changed[i]["text"] == (kept if gone else texts[i]) for i, (_, gone, kept) in expected.items())


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rows_without_an_id_of_their_own_are_compared(spark, doc_id):
    passage = " ".join(f"p{i}" for i in range(30))
    long = " ".join(f"a{i}" for i in range(200)) + f" {passage}"
    rows = [(doc_id, long), (doc_id, f"{passage} end"), (doc_id, f"start {passage}"), (3, "other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = sorted((row["doc_id"] is None, row["doc_id"], row["n_removed"], row["kept_text"])
                   for row in substring_dedup.remove_repeats(docs).collect())
    assert found == [(False, 3, 0, "other words"), *((doc_id is None, doc_id, n, text) for n, text in
                                                    [(0, long), (30, "end"), (30, "start")])]


def test_tokens_match_the_tokenizer_library(docs, texts):
    path = byte_bpe.default_ranks_path()
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.tokenize(docs, path).collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_leaked_items_are_found(spark, docs, texts):
    items = [(1, "Which bird of the far north sings at noon? The grey heron sings then."),
             (2, "How many rivers cross the old stone bridge at once? Exactly seven rivers do."),
             (3, None), (4, ""), (1, "Which bird of the far north sings at noon? The grey heron sings then.")]
    table = spark.createDataFrame(items, "item_id long, text string")
    leaks = [(900, f"{texts[5]} {items[0][1].upper()} {texts[6]}", None, None, None, ""),
             (901, "How many rivers cross the old stone bridge at once? Nobody knows.", None, None, None, "")]
    mixed = docs.union(spark.createDataFrame(leaks, SCHEMA))
    found = decontaminate.find_contaminated(mixed, table).collect()
    assert [(row["doc_id"], row["item_id"]) for row in found] == [(900, 1)]
    assert decontaminate.drop_contaminated(mixed, table).count() == mixed.count() - 1
    assert decontaminate.find_contaminated(mixed, table.limit(0)).count() == 0


def test_block_bounds_lose_no_item():
    draw = random.Random(1)
    items = [(i, " ".join(draw.choices([f"w{k}" for k in range(60)], k=12)), "") for i in range(50)]
    index = decontaminate.ItemIndex(items)
    for _ in range(50):
        query = np.unique([index.number[w.encode()] for w in draw.choices([f"w{k}" for k in range(60)], k=25)
                           if w.encode() in index.number])
        every = {i: sum(w for t in query.tolist() for j, w in index.postings[t] if j == i) for i in range(50)}
        assert dict(index.search(query, 0.4)) == pytest.approx({i: s for i, s in every.items() if s >= 0.4})


def test_languages_of_held_out_texts(spark):
    spoken = {"en": ["the", "thing", "with", "of"], "de": ["der", "nicht", "und", "schon"],
              "fr": ["le", "eaux", "que", "pour"], "xx": ["qaq", "zuz", "qoq"]}
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices(spoken[lang], k=20)), lang) for i, lang in enumerate([*spoken] * 40)]
    docs = spark.createDataFrame([*rows, (998, None, "en"), (999, "12 + 3", None)], "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id % 5 <> 0"))
    found = {row[0]: row[1] for row in docs.select("doc_id", language_id.identify(docs, model)).collect()}
    assert all(found[i]["lang"] == lang and 0 <= found[i]["score"] <= 1 for i, _, lang in rows)
    assert found[998]["lang"] == found[999]["lang"] == "und"
    assert language_id.fit(docs.limit(0))["families"] == []


def test_text_probabilities(docs, texts):
    training = docs.where("doc_id % 3 <> 0")
    counts = Counter(token for i, text in enumerate(texts) if i % 3 for token in ngram_trie.tokens((text or "").encode()))
    total = counts.total()
    for row in ngram_trie.score_texts(docs, training).collect():
        tokens = ngram_trie.tokens((texts[row["doc_id"]] or "").encode())
        base = sum(np.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens)
        assert row["base_score"] == pytest.approx(base)
        assert (row["n_tokens"], row["n_known"]) == (len(tokens), sum(token in counts for token in tokens))
        assert row["train_tokens"] == total and row["score"] < 0
    one_reading = ngram_trie.score_texts(docs, F.col("doc_id") % 3 != 0).orderBy("doc_id").collect()
    for one, two in zip(one_reading, ngram_trie.score_texts(docs, training).orderBy("doc_id").collect(), strict=True):
        assert tuple(one) == pytest.approx(tuple(two))


def test_rare_words_and_their_runs_count_in_a_large_corpus(spark):
    # Made-up words: 25,000 common ones, and a phrase of rare ones that is seen twice.
    common = [(i, " ".join(f"w{k}" for k in range(i * 250, i * 250 + 250)) + " ") for i in range(100)]
    phrase = "quorl besnit vamdo"
    training = spark.createDataFrame([(i, text * 10) for i, text in common] + [(100, phrase), (101, phrase)],
                                     "doc_id long, text string")
    docs = spark.createDataFrame([(0, phrase), (1, "vamdo besnit quorl")], "doc_id long, text string")
    seen, shuffled = ngram_trie.score_texts(docs, training).orderBy("doc_id").collect()
    assert seen["base_score"] == pytest.approx(shuffled["base_score"])
    assert seen["score"] > shuffled["score"] + 3


def test_probabilities_after_a_context_sum_to_one(spark):
    training = spark.createDataFrame([(0, "a b a c"), (1, "a b b"), (2, "c a b a")], "doc_id long, text string")
    words = ["a", "b", "c", "unseen"]
    texts = ["a b", *(f"a b {word}" for word in words)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row["score"] for row in ngram_trie.score_texts(docs, training).collect()}
    counts = Counter(tuple(run[i:i + n]) for text in ("a b a c", "a b b", "c a b a") for run in [["", *text.split(), ""]]
                     for n in (1, 2, 3) for i in range(len(run) - n + 1))

    def chance(*run):
        if len(run) == 1:
            return (counts[run] / (2 if run == ("",) else 1) + 1) / (14 + 4 + 1)
        prior = ngram_trie.PRIOR[len(run) - 2]
        context = counts[run[:-1]] / (2 if run[:-1] == ("",) else 1)
        return (counts[run] + prior * chance(*run[1:])) / (context + prior)

    for i, text in enumerate(texts):
        run = ["", *text.split(), ""]
        every = [chance(*run[:2]), *(chance(*run[k:k + 3]) for k in range(len(run) - 2))]
        assert found[i] == pytest.approx(np.log10(every).sum())
    assert sum(chance("a", "b", word) for word in ["", *words]) == pytest.approx(1)


def test_trie_finds_exactly_its_keys():
    draw = np.random.default_rng(1)
    names = np.unique(draw.integers(0, 1 << 42, 50_000, np.uint64) >> np.uint64(10) << np.uint64(3))
    trie = ngram_trie.TrieShard(names, 42)
    assert (trie.find(names) == np.arange(len(names))).all()
    others = np.setdiff1d(np.concatenate([names + np.uint64(1), draw.integers(0, 1 << 42, 50_000, np.uint64)]), names)
    assert (trie.find(others) == -1).all()


def test_shards_keep_to_the_limit(docs, spark):
    for limit in (10_000_000, 3_000, 500):
        rows = extendible_shards.assign_shards(docs.union(docs), shard_bytes=limit)
        assert rows.count() == 2 * docs.count()
        shards = extendible_shards.directory(rows).collect()
        assert all(row["n_bytes"] <= limit or row["n_docs"] == 1 for row in shards)
        names = sorted(row["shard"] for row in shards)
        assert not any(b.startswith(a) for a, b in zip(names, names[1:]))  # no prefix lies within another


def test_licence_notices(spark):
    texts = ["Some text.\nlicensed under the Apache Licence version 2.0\nMore text.", "The MIT building is open.",
             "This work is licensed under the GNU General\nPublic License, version 3.\n\nBye", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [(row["doc_id"], row["license"]) for row in license_scan.scan_licenses(docs).orderBy("doc_id").collect()]
    assert found == [(0, "Apache-2.0"), (2, "GPL-3.0")]


def test_licence_notices_within_longer_text(spark):
    # Made-up notices.
    texts = ["Copyright 2024 Foo Inc. Released under the MIT License. See LICENSE for details.",
             "The tool was written in spring. It is licensed under the Apache\nLicense, Version 2.0. Later it was\nrewritten.",
             "Licensed under the Apache License, Version 1.1."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [(row["doc_id"], row["license"]) for row in license_scan.scan_licenses(docs).orderBy("doc_id").collect()]
    assert found == [(0, "MIT"), (1, "Apache-2.0")]


MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

* Redistributions of source code must retain the above copyright notice, this list of conditions and the following
  disclaimer.
* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
  disclaimer in the documentation and/or other materials provided with the distribution.
* Neither the name of Foo Inc. nor the names of its contributors may be used to endorse or promote products derived
  from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def test_full_licence_texts(spark):
    # The documents around the licence texts are made up.
    texts = [f"Copyright (c) 2024 Foo Inc.\n\n{MIT_TEXT}\n\nNow to something else.",
             f"A tool of Foo Inc. {BSD_TEXT} Now to something else."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row for row in license_scan.scan_licenses(docs).collect()}
    assert {i: row["license"] for i, row in found.items()} == {0: "MIT", 1: "BSD-3-Clause"}
    assert found[0]["passage"] == MIT_TEXT


def test_revisits_take_the_latest_earlier_response(spark):
    def record(i, url, day, status, **headers):
        return i, url, f"2025-01-{day:02} 00:00:00" if day else None, status, {k.replace("_", "-"): v for k, v in headers.items()}

    rows = [record(1, "http://www.a.example/p/?utm_source=x#top", 1, 200, etag='"1"', server="old", content_length="9"),
            record(2, "https://a.example/p", 3, 200, etag='"2"', server="old", content_length="8"),
            record(3, "https://A.example/p", 2, 304, etag='W/"1"', server="new", content_length="0"),
            record(4, "https://a.example/p", 4, 304, etag='"1"'), record(5, "https://a.example/q", 4, 304),
            record(6, "https://a.example/p", 5, 304), record(7, None, 5, 304), record(8, "https://a.example/p", 0, 304)]
    captures = spark.createDataFrame(rows, "record_id long, url string, fetched_at string, status int, headers map<string,string>")
    found = {row["record_id"]: row for row in revisits.resolve_revisits(
        captures.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))).collect()}
    assert {i: (row["state"], row["response_id"]) for i, row in found.items()} == {
        3: ("resolved", 1), 4: ("changed", 2), 5: ("no earlier response", None), 6: ("no validator", 2),
        7: ("no earlier response", None), 8: ("no earlier response", None)}
    assert found[3]["headers"] == {"etag": 'W/"1"', "server": "new", "content-length": "9"}


def test_empty_tables(none, spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert quality_rules.judge_documents(none).count() == 0
    assert simhash_links.link_documents(none).count() == 0
    assert substring_dedup.drop_repeats(none).count() == 0
    assert decontaminate.find_contaminated(none, items).count() == 0
    assert byte_bpe.tokenize(none).count() == 0
    assert extendible_shards.assign_shards(none).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
    assert ngram_trie.score_texts(none, none).count() == 0


def test_pipeline_runs_on_odd_rows(spark, odd_dir):
    import corpus_pipeline

    result = corpus_pipeline.run(spark, odd_dir)
    assert result.columns == ["doc_id", "ids", "decoded"]
    assert 0 < result.count() < 1000


def test_rare_and_long_words_are_encoded_as_the_library_does(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "DICTIONARY_PARTS", 5)
    draw = random.Random(2)
    # Made-up words, most of them seen once, and texts without spaces.
    texts = [" ".join("".join(draw.choices("abcdeé中9'", k=draw.randint(1, 60))) for _ in range(80)) for _ in range(20)]
    texts += ["漢字" * 3000, " lead", "trail ", "a  b\n\n c <|endoftext|> don't"]
    table = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, ids int")
    path = byte_bpe.default_ranks_path()
    ranks = byte_bpe.read_ranks(path)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.tokenize(table, path).collect()
    assert {row["doc_id"]: (row["ids"], bytes(row["decoded"])) for row in found} == {
        i: (library.encode_ordinary(text), text.encode()) for i, text in enumerate(texts)}


def test_languages_are_learned_from_few_texts_and_many_copies(spark):
    # Made-up rows: one text copied 20,000 times, one language with a single text.
    copies = spark.range(20_000).select(F.lit("the cat and the dog").alias("text"), F.lit("en").alias("lang"))
    others = spark.createDataFrame([("kissa ja koira ovat ystäviä", "fi"), ("the hen and the fox", "en"), (None, "en"), ("x", None)],
                                   "text string, lang string")
    model = language_id.fit(copies.union(others), sample_rows=2)
    assert model["families"] == ["germanic", "uralic"]
    found = others.select("text", language_id.identify(others, model).alias("found")).select("text", "found.lang").collect()
    assert {row["text"]: row["lang"] for row in found} == {
        "kissa ja koira ovat ystäviä": "fi", "the hen and the fox": "en", None: "und", "x": found[-1]["lang"]}


def test_near_copies_go_whatever_the_columns_are_called(spark):
    text = " ".join(f"word{i}" for i in range(50))
    table = spark.createDataFrame([(1, text, 1), (2, text, 2), (3, "other words here now", 3)], "doc_id long, text string, copy_id int")
    assert sorted(row["copy_id"] for row in simhash_links.keep_one_each(table).collect()) == [1, 3]
