"""Words learned from pages, and how names are split."""

from __future__ import annotations

from itertools import product
from math import log

import pytest

from payledger.llm import url_filter


def test_hosts_without_a_listed_word_are_blocked_by_what_their_pages_say(spark):
    # Hosts and texts are made up for the test.
    bad, good = "casino poker jackpot lucky wheel spin", "green garden stone bridge"
    rows = [(k, f"http://{('luckywheel', 'wheelspin')[k % 2]}{k}.example.net/p", bad) for k in range(40)]
    rows += [(k, f"http://{('greengarden', 'stonebridge')[k % 2]}{k}.example.net/p", good) for k in range(40, 120)]
    pages = spark.createDataFrame([*rows, (200, "http://luckyspin.example.net/p", None), (201, "http://greenbridge.example.net/p", None)],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, url_filter.fit_url_model(pages), []).collect()}
    assert found == {k: "block" if k < 40 or k == 200 else "allow" for k in found} and len(found) == 122


def test_every_word_inside_a_host_is_kept(spark):
    long_word = "donaudampfschifffahrtsgesellschaft"
    pages = spark.createDataFrame([(f"http://my{long_word}.de/", f"my {long_word} my elsewhere"), (None, "other"), ("http://x.de", None)],
                                  "url string, html string")
    words = url_filter.fit_url_model(pages, ("casino",)).words
    assert words == {"casino": log(1 / 6), "my": log(2 / 6), long_word: log(1 / 6)}
    assert url_filter.split_words(f"my{long_word}", words) == ["my", long_word]


def test_splits_are_the_likeliest_of_all():
    words = {"a": log(0.2), "ab": log(0.3), "ba": log(0.1), "abb": log(0.05), "b": log(0.02)}

    def score(parts: list[str]) -> float:
        return sum(words.get(p, (min(words.values()) - 5) * len(p)) for p in parts)

    for letters in product("abc", repeat=5):
        name = "".join(letters)
        ways = []
        for cuts in product((False, True), repeat=4):
            ends = [k + 1 for k, cut in enumerate(cuts) if cut]
            ways.append([name[a:b] for a, b in zip([0, *ends], [*ends, 5], strict=True)])
        assert score(url_filter.split_words(name, words)) == pytest.approx(max(map(score, ways)))
