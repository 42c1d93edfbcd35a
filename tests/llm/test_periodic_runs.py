"""Runs against a search over all periods, on texts made up here."""

from __future__ import annotations

import random
import re

import pytest

from payledger.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs int, longest string"


def runs_by_search(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period, kept where no shorter period fits it."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period) and not any(
                    all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def made_up_words(choose: random.Random) -> list[str]:
    """Random words with some loops in them, also loops of loops."""
    words: list[str] = []
    for _ in range(choose.randint(0, 6)):
        part = choose.choices("abcdE", k=choose.randint(1, 7))
        if choose.random() < 0.3:
            part = part * choose.randint(2, 6) + choose.choices("ab", k=choose.randint(0, 2))
        words += part * choose.choice([1, 1, 2, 3, 4, 5, 9]) + part[:choose.randint(0, len(part))]
    return words


def test_runs_of_random_words():
    choose = random.Random(2)
    for _ in range(1500):
        words = [ord(w) for w in made_up_words(choose)]
        assert periodic_runs.runs_of(words) == runs_by_search(words), words


def test_fibonacci_words_and_powers():
    a, b = [0], [0, 1]
    while len(b) < 400:
        a, b = b, b + a
    for words in (b, b[:50] * 6, [0] * 5, [0] * 6, [0, 1] * 3, [0, 1] * 4, []):
        assert periodic_runs.runs_of(words) == runs_by_search(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    choose = random.Random(4)
    made = [choose.choice([" ", "\n", " \t"]).join(made_up_words(choose)) for _ in range(400)]
    return [*made, None, "", " \n", "no\x1csplit " * 7, "é \x85 " * 8, "word " * 300_000, "x" * 200_000, " ".join(map(str, range(5000)))]


def test_texts_keep_the_first_period_of_each_run(spark, texts):
    docs = spark.createDataFrame([(k, text, 1, "x") for k, text in enumerate(texts)], SCHEMA).repartition(4)
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(docs, into="longest").collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = [(0, 300_000, 1)] if len(words) == 300_000 else [] if len(words) == 5000 else runs_by_search(words)
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        assert [tuple(r) for r in found[k].longest.runs] == runs
        assert found[k].longest.text == " ".join(kept) and found[k].runs == 1


def test_summary(spark):
    rows = [(1, "a b " * 4 + "c c c c c c c c", 1, "x"), (2, "", 1, "x"), (None, None, 1, "x"), (3, "a a a a a a b b b b b b", None, None)]
    found = {r.doc_id: r for r in periodic_runs.run_summary(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1][1:6] == (2, 0, 8, 2, 4000) and found[3][1:6] == (2, 0, 6, 1, 6000)
    assert found[2][1:6] == (0, None, None, None, None) and found[2][1:] == found[None][1:]
    assert periodic_runs.run_summary(spark.createDataFrame([], SCHEMA)).count() == 0
