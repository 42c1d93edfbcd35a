"""Exact copies against a plain grouping, on small tables made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from payledger.llm import exact_copies, queries

SCHEMA = "doc_id long, text string, n long, digest string, run int"


def made_up_texts() -> list[tuple]:
    """Copies in groups from two to hundreds, copies but for white space, and null, empty, long and repeated rows."""
    choose = random.Random(5)
    words = ["a", "b", "ä", "A", " ", "\x00"]
    texts = [None, "", " ", "\n\t\r\x0b\x0c", "x" * 200_000, "one  two", "one\ttwo", " one two", "one two "]
    texts += ["".join(choose.choices([*words, " ", "\n", "  "], k=choose.randint(1, 4))) for _ in range(600)]
    texts += ["the  same text"] * 250 + ["the same\ntext"] * 250
    choose.shuffle(texts)
    rows = [(k * 7 % 5000, text, 1, "x", 3) for k, text in enumerate(texts)]
    return [*rows, rows[5], rows[5], rows[6], (None, "only here", 1, None, None), (None, "the same text", 1, None, None),
            (None, "twice", 1, None, None), (None, "twice", 1, None, None)]


@pytest.fixture()
def small_batches(spark):
    """Runs cross the borders of Arrow batches."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    yield
    spark.conf.set(name, before)


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize("parts", [1, 23])
@pytest.mark.parametrize("hot_share", [1, 1000])
def test_groups_are_those_of_equal_texts(spark, monkeypatch, parts, hot_share):
    monkeypatch.setattr(exact_copies, "HOT_SHARE", hot_share)
    rows, groups = made_up_texts(), defaultdict(list)
    for row in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", row[1] or "")].append(row[0])
    expected = []
    for text, ids in groups.items():
        keep = min((x for x in ids if x is not None), default=None)
        expected += [(x, keep, len(ids), hashlib.sha256(text.encode()).digest()) for x in ids]
    found = exact_copies.find_exact_copies(spark.createDataFrame(rows, SCHEMA).repartition(parts)).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, bytes(r.digest)) for r in found), key=str) == sorted(expected, key=str)
    stay = [r for r in found if r.kept]
    assert len(stay) == len(groups) == len({bytes(r.digest) for r in stay}) and all(r.doc_id == r.keep_id for r in stay)


def test_equal_digests_of_different_texts_stay_apart(spark):
    rows = [(b"d" * 32, check, k, k) for k, check in enumerate([7, 8, 7, 9, 8, 7])]
    found = exact_copies.first_copies(spark.createDataFrame(rows, "digest binary, check long, id long, place long").repartition(3))
    assert sorted((r.check, r.id, r.n) for r in found.collect()) == [(7, 0, 3), (8, 1, 2), (9, 3, 1)]


def test_query_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.exact_copies_of_documents(spark, str(tmp_path))
    assert found.count() == 0
    assert dict(found.dtypes) == {"doc_id": "bigint", "keep_id": "bigint", "group_size": "bigint", "kept": "boolean", "text_sha256": "string"}
