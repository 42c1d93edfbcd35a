"""Each operator against plain Python on small rows made up here, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Reference

from payledger.llm import (bpe, components, licenses, line_dedup, ngram_join, packing, pii, quality, url_filter,
                           vector_links, warc)

DOCS = "doc_id long, text string, path int, spans string"
WORDS = "[^\x20\x09-\x0d]+"


def made_up_texts(seed: int, n: int = 120) -> list[tuple]:
    """Random words, with copies, near copies, shared lines, repeated and null ids, and null, empty and long texts."""
    choose = random.Random(seed)
    vocabulary = ["".join(choose.choices("abcdefgÉß", k=choose.randint(1, 7))) for _ in range(400)]
    rows = []
    for doc_id in range(n):
        words = choose.choices(vocabulary, k=choose.randint(1, 80))
        lines = [" ".join(words), *choose.choices(["Home | About", " home | ABOUT\t", "", "one off %d" % doc_id], k=2)]
        rows.append((doc_id, "\n".join(lines), 1, "x"))
        if doc_id % 3 == 0:
            words[choose.randrange(len(words))] = "changed"
            rows.append((1000 + doc_id, " ".join(words).upper() + "\n" + "\n".join(lines[1:]), 1, None))
    same = "the same text in many rows of the table, over and over again"
    rows += [(2000 + k, same, None, None) for k in range(30)]
    return [*rows, (3000, None, 1, "x"), (3001, "", 1, "x"), (3002, " \n\t", 1, "x"), (3003, "ab" * 40_000, 1, "x")]


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {row[0]: row[1] or "" for row in made_up_texts(1)}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(1), DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def find(parents: dict, x: int) -> int:
    while parents[x] != x:
        x = parents[x]
    return x


def test_near_duplicates_are_those_of_all_pairs(docs, texts, empty):
    sets = {}
    for doc_id, text in texts.items():
        words = re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    parents = {x: x for x in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((find(parents, a), find(parents, b)))
                parents[high] = low
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs, filter_bits=1 << 16).collect()}
    assert found == {x: (len(sets[x]), find(parents, x)) for x in sets}
    assert ngram_join.near_duplicates(empty, filter_bits=1 << 16).count() == 0


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_go(docs, texts, empty, keep_first):
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    lines = {x: text.split("\n") for x, text in texts.items()}
    counts = Counter(k for some in lines.values() for k in {key(line) for line in some} if k)
    seen, expected = set(), {}
    for x in sorted(lines):
        kept = []
        for line in lines[x]:
            k = key(line)
            if counts[k] < 10 or keep_first and k not in seen:
                kept.append(line)
            seen.add(k)
        expected[x] = ("\n".join(kept), len(lines[x]), len(lines[x]) - len(kept))
    found = line_dedup.drop_repeated_lines(docs, keep_first=keep_first, filter_bits=1 << 16)
    assert {r.doc_id: tuple(r.line_dedup) for r in found.collect()} == expected
    assert line_dedup.drop_repeated_lines(empty, filter_bits=1 << 16).count() == 0


def test_tokens_are_those_of_the_library_in_leaves_too(docs, texts, empty):
    reference = Reference.from_file(bpe.default_vocabulary())
    for leaf_chars in (50, 1 << 15):
        encoded = bpe.decode_documents(bpe.encode_documents(docs, leaf_chars=leaf_chars), into="back")
        found = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), r.back) for r in encoded.collect()}
        assert found == {x: (reference.encode(text, add_special_tokens=False).ids, text) for x, text in texts.items()}
    assert bpe.encode_documents(empty).count() == 0


def test_parts_cut_anywhere_join_exactly():
    with open(bpe.default_vocabulary(), "rb") as file:
        tokens = bpe.Tokenizer(file.read())
    reference = Reference.from_file(bpe.default_vocabulary())
    choose = random.Random(4)
    for _ in range(500):
        text = "".join(choose.choices(choose.sample(["a", "th", "'", "'s", " ", "  ", "\n", "é", "日本", "!", "12"], 4), k=120))
        cut = choose.randrange(120)
        joined = tokens.join(tokens.encode(text[:cut]), tokens.encode(text[cut:]))
        assert joined.tolist() == reference.encode(text, add_special_tokens=False).ids


def test_packed_pieces_cover_documents_without_gaps(docs, texts, empty):
    reference = Reference.from_file(bpe.default_vocabulary())
    rows = packing.pack_documents(docs, capacity=64).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    for doc_id, text in texts.items():
        total = len(reference.encode(text, add_special_tokens=False).ids) + 1
        assert sum(length for *_, length in pieces[doc_id]) == total
        assert len(pieces[doc_id]) == -(-total // 64)
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 64 + 1
    assert packing.pack_documents(empty).count() == 0


def test_personal_data_by_form_and_by_context(spark, empty):
    # Names, numbers and addresses are made up for the test.
    rows = [(k, f"write to member id: user{k}@mail.example.com soon", 1, "x") for k in range(8)]
    rows += [(50, "known by member id: QX-99-1234 only", 1, "x"), (51, "call +1 (535) 555-7349, host 8.8.8.256", 1, "x"),
             (52, "card 4111 1111 1111 1111 or 4111 1111 1111 1112", 1, "x"), (53, None, 1, "x"), (None, "", 1, "x")]
    table = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in pii.find_personal_data(table).collect()}
    assert found[50] == [("identifier", 20, 30)]
    assert found[51] == [("phone", 5, 22)] and found[52] == [("card", 5, 24)] and found[53] == found[None] == []
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(table).collect()}
    assert masked[3] == "write to member id: [EMAIL] soon" and masked[53] is None
    assert pii.find_personal_data(empty).count() == 0


def test_archives_give_back_every_payload(spark):
    rows = [(1, "http://a/ b", b"x" * 5000), (2, None, b"x" * 5000), (3, "http://c", b""), (4, "http://d", None),
            (5, "http://e", bytes(range(256)) * 9), (None, "http://f", b"x" * 5000)]
    schema = "record_id long, target_uri string, payload binary"
    read = warc.read_archives(warc.write_archives(spark.createDataFrame(rows, schema), chunk_bytes=512)).collect()
    found, payloads = {r.record_id: r for r in read if r.last}, defaultdict(bytes)
    for r in sorted(read, key=lambda r: r.chunk_no):
        payloads[r.record_id] += bytes(r.data)
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        "1": ("revisit", "2"), "2": ("response", None), "3": ("revisit", "4"), "4": ("response", None),
        "5": ("response", None), None: ("revisit", "2")}
    assert payloads["5"] == rows[4][2] and payloads["2"] == rows[1][2] and found["1"].n_bytes == 5000
    assert found["1"].digest == base64.b32encode(hashlib.sha1(b"x" * 5000).digest()).decode()
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], schema))).count() == 0


def test_vector_links_are_those_of_all_pairs(spark):
    random_numbers = np.random.default_rng(3)
    centres = random_numbers.standard_normal((12, 32))
    rows = [(k, [float(x) for x in centres[k % 12] + 0.15 * random_numbers.standard_normal(32)], k % 12 % 2) for k in range(400)]
    rows += [(500, rows[0][1], 0), (501, rows[0][1], 1), (502, rows[0][1], None), (503, None, 0), (504, [0.0] * 32, 0),
             (505, [float("nan")] * 32, 0), (506, [None] * 32, 0), (507, [1.0], 0), (508, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    usable = [(k, np.array(v, np.float32).astype(float), label) for k, v, label in rows[:402]]
    parents, links = {row[0]: row[0] for row in rows}, Counter()
    for i, (a, x, one) in enumerate(usable):
        for b, y, other in usable[:i]:
            if one == other and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                links.update((a, b))
                low, high = sorted((find(parents, a), find(parents, b)))
                parents[high] = low
    found = {r.vec_id: r for r in vector_links.near_duplicate_vectors(table).collect()}
    assert all(r.n_links <= links[k] for k, r in found.items())
    assert sum(r.n_links for r in found.values()) >= 0.995 * sum(links.values()) > 1000
    assert all(found[k].component_id == find(parents, k) for k in parents)


def test_held_out_documents_are_judged_right(spark, empty):
    choose = random.Random(6)

    def text(good: bool) -> str:
        mark = "" if good else "***"
        return " ".join("".join(choose.choices("abcdef", k=3)) + mark for _ in range(60))

    rows = [(k, text(k % 4 > 0), 1, "x") for k in range(400)] + [(None, None, 1, "x")]
    table = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(k, int(k % 4 > 0), 0) for k in range(200)] + [(None, 1, None)], "doc_id long, quality int, toxic int")
    judged = quality.judge_quality(table, quality.fit_quality_model(table, labels)).collect()
    right = [r.quality_rules.kept == (r.doc_id % 4 > 0) for r in judged if r.doc_id is not None and r.doc_id >= 200]
    assert sum(right) >= 0.97 * len(right) and not [r for r in judged if r.doc_id is None][0].quality_rules.kept
    assert quality.judge_quality(empty, quality.fit_quality_model(empty, labels)).count() == 0


def test_addresses_follow_rules_then_words(spark):
    hosts = ["greengarden", "stonebridge", "casinogreen", "stonecasino"]
    rows = [(k, f"http://{hosts[k % 4]}.example.net/en/{k}", "green garden stone bridge casino") for k in range(200)]
    rows += [(900, "http://A.Org/x?y", ""), (901, "http://org", None), (902, None, None), (903, "no scheme", ""), (904, "http://casinogarden.net/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = [url_filter.Rule("org", "/", "allow"), url_filter.Rule("a.org", "/x", "block")]
    found = {r.page_id: r for r in url_filter.judge_urls(pages, url_filter.fit_url_model(pages), rules).collect()}
    assert all(found[k].verdict == ("block" if "casino" in hosts[k % 4] else "allow") for k in range(200))
    assert (found[900].host, found[900].path, found[900].rule, found[900].verdict) == ("a.org", "/x", "a.org/x", "block")
    assert found[901].rule is None and found[902].host == found[903].path == "" and found[902].verdict == "allow"
    assert found[904].verdict == "block"


def test_licences_are_found_and_inherited(spark, empty):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/LICENSE.txt", None),
            ("a/b/y.py", "# Licensed under the Apache License, Version 2.0.\ncode"), ("z/x.py", "mit and license"), (None, "MIT License"), ("top.py", "")]
    files = spark.createDataFrame([(*row, 5) for row in rows], "path string, text string, score int")
    found = {r.path: (r.licence, r.origin, r.licence_path) for r in licenses.find_licences(files).collect()}
    assert found["a/b/c/x.py"] == ("MIT", "inherited", "a/LICENSE") and found["a/b/y.py"][:2] == ("Apache-2.0", "own")
    assert found["z/x.py"] == found["top.py"] == found[None] == (None, None, None)
    plan = licenses.find_licences(files)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert licenses.find_licences(empty.select(F.col("spans").alias("path"), "text")).count() == 0


def test_components_reach_along_chains(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, 7), (None, 3), (5, 9), (9, 5)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(101, 161)}, 9: 5}
