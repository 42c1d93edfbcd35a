"""Allow or block web addresses: fixed rules first, then the words in host and path.

Host names often run words together.  A unigram model of the pages' own words splits them (Viterbi),
and multinomial naive Bayes judges the words of host and path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from payledger.llm.staging import staged

#: Words that mark an address as unwanted when the classifier is trained: one in its host, or several in its page.
UNWANTED_WORDS = ("adult", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "nude", "pills",
                  "poker", "porn", "sex", "slots", "spam", "viagra", "warez", "xxx")
#: So many different ones in a page's text mark its address.
UNWANTED_IN_TEXT = 3
#: No part of a host name is longer, so neither is a word inside one.
LONGEST_WORD = 63
#: Tokens are hashed into this many cells, which bounds the classifier.
CELLS = 1 << 18


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains if the path starts with ``path``."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class UrlModel:
    """Log probability of each word; log ratio of unwanted to wanted for each cell; the prior's log ratio."""

    words: dict[str, float]
    log_ratio: np.ndarray
    prior: float


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def split_words(name: str, words: dict[str, float]) -> list[str]:
    """The likeliest split of a name into words; each unknown run costs more than any known word."""
    unknown = min(words.values(), default=0.0) - 5.0
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(max((best[start][0] + words.get(name[start:end], unknown * (end - start)), start)
                        for start in range(max(0, end - LONGEST_WORD), end)))
    found, end = [], len(name)
    while end:
        found.append(name[best[end][1]:end])
        end = best[end][1]
    return found[::-1]


def _tokens(host: str, path: str, split: dict[str, list[str]], words: dict[str, float]) -> list[str]:
    if host not in split:
        if len(split) >= 100_000:
            split.clear()
        split[host] = [f"host {w}" for part in re.findall("[a-z]+", host) for w in split_words(part, words)]
    return split[host] + [f"path {w}" for w in re.findall("[a-z]+|[0-9]", path.lower())]


def _token_lists(batches: Iterator[tuple[pa.Array, pa.Array]], words: dict[str, float]) -> Iterator[list[list[str]]]:
    """Tokens of every address; each host is split once per task."""
    split: dict[str, list[str]] = {}
    for hosts, paths in batches:
        yield [_tokens(host, path, split, words) for host, path in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)]


def _cells(tokens: list[str]) -> list[int]:
    return [crc32(t.encode()) % CELLS for t in tokens]


def _word_counts(pages: DataFrame) -> tuple[list[Row], int]:
    """How often the pages' texts hold each word that occurs inside some host name, and how many words they have in all."""
    words = F.regexp_extract_all(F.lower("html"), F.lit("[a-z]+"), F.lit(0))
    counts = staged(pages.select(F.explode(words).alias("word")).groupBy("word").count(), "page_words")
    names = (pages.select(F.explode(F.regexp_extract_all(url_parts(F.col("url"))[0], F.lit("[a-z]+"), F.lit(0))).alias("name")).distinct()
             .select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start")))
    longest = F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1)
    inside = names.select(F.explode(F.transform(F.sequence(F.lit(1), longest), lambda n: F.substring("name", F.col("start"), n))).alias("word")).distinct()
    return counts.join(inside, "word", "left_semi").collect(), counts.agg(F.sum("count")).first()[0] or 0


def fit_url_model(pages: DataFrame, unwanted: tuple[str, ...] = UNWANTED_WORDS) -> UrlModel:
    """Count words in all pages (``html``), then tokens in all their addresses (``url``).

    An address counts as unwanted if its split host holds one of the ``unwanted`` words, or its page
    ``UNWANTED_IN_TEXT`` different ones.  So words of hosts that lead to such pages are learned too.
    """
    host, path = url_parts(F.col("url"))
    counts, n_words = _word_counts(pages)
    total = n_words + len(unwanted)
    words = {w: log(1 / total) for w in unwanted} | {r["word"]: log(r["count"] / total) for r in counts}
    told = F.size(F.array_intersect(F.regexp_extract_all(F.lower("html"), F.lit("[a-z]+"), F.lit(0)), F.array(*map(F.lit, unwanted)))) >= UNWANTED_IN_TEXT
    shared = pages.sparkSession.sparkContext.broadcast(words)
    marks = {f"host {word}" for word in unwanted}

    @F.arrow_udf("struct<cells: array<int>, marked: boolean>")
    def examined(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for addresses in _token_lists(batches, shared.value):
            yield pa.array([{"cells": _cells(tokens), "marked": not marks.isdisjoint(tokens)} for tokens in addresses],
                           pa.struct([("cells", pa.list_(pa.int32())), ("marked", pa.bool_())]))

    seen = (pages.where("url is not null").select(examined(host, path).alias("s"), F.coalesce(told, F.lit(False)).alias("told"))
            .select((F.col("s.marked") | F.col("told")).alias("marked"), F.explode(F.concat(F.array(F.lit(-1)), "s.cells")).alias("cell"))
            .groupBy("cell").agg(F.count_if("marked").alias("bad"), F.count_if(~F.col("marked")).alias("good")).collect())
    known = {r["cell"]: (r["bad"] + 1, r["good"] + 1) for r in seen}
    bad, good = known.pop(-1, (1, 1))
    log_ratio = np.zeros(CELLS)  # tokens never seen say nothing
    if known:
        counts = np.array(list(known.values()), float)
        log_ratio[list(known)] = np.log(counts / counts.sum(axis=0)) @ [1, -1]
    return UrlModel(words, log_ratio, log(bad / good))


def judge_urls(pages: DataFrame, model: UrlModel, rules: list[Rule]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) for each ``url``.

    The longest rule that fits decides; ``rule`` is its host and path.  Where none fits it is null and
    the classifier decides.  A null address, or one without ``://``, has an empty host and path, and
    is allowed.  Columns with these names are replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def unwanted(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        model = shared.value
        for addresses in _token_lists(batches, model.words):
            yield pa.array([bool(tokens) and model.prior + model.log_ratio[_cells(tokens)].sum() > 0 for tokens in addresses], pa.bool_())

    host, path = url_parts(F.col("url"))
    fits = [F.when((F.concat(F.lit("."), F.col("host")).endswith(f".{rule.host}")) & F.col("path").startswith(rule.path),
                   F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
            for rule in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return (pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})
            .withColumn("rule", F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>")))
            .withColumn("verdict", F.coalesce("rule.verdict", F.when(unwanted("host", "path"), "block").otherwise("allow")))
            .withColumn("rule", F.col("rule.rule")))
