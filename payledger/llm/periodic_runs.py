"""Stretches of text in which the same words come round again and again, as in stuck or looping output.

A run is a stretch of words with smallest period q that fills at least MIN_PERIODS periods and MIN_WORDS words, and
that neither neighbouring word extends.

Most texts are settled by counting: in a run, every three words in a row come up MIN_PERIODS - 1 times or more, so
the rest of a text is left out without loss.  What remains goes word by word through its suffix automaton.  The
states of all suffixes that end at a word form a path to the root, and each state there remembers where it ended last.
Appending a word recolours the path, as access in a link-cut tree does.  A segment of one old colour whose longest
suffix is at least as long as the distance between old and new end is a square, and tells where its run starts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.llm import arrays

MIN_PERIODS = 4
MIN_WORDS = 6
_COUNTED = 3


def _suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Each state's suffix link and longest length, and the state of every prefix."""
    following: list[dict[int, int]] = [{}]
    link, length, prefixes = [-1], [0], [0]
    for word in words:
        new, state = len(length), prefixes[-1]
        length.append(length[state] + 1)
        following.append({})
        link.append(0)
        while state >= 0 and word not in following[state]:
            following[state][word] = new
            state = link[state]
        if state >= 0:
            target = following[state][word]
            if length[target] != length[state] + 1:
                copy = len(length)
                length.append(length[state] + 1)
                following.append(following[target].copy())
                link.append(link[target])
                link[target] = copy
                while state >= 0 and following[state].get(word) == target:
                    following[state][word] = copy
                    state = link[state]
                target = copy
            link[new] = target
        prefixes.append(new)
    return link, length, prefixes[1:]


def _chain_heads(link: list[int], length: list[int]) -> list[int]:
    """Cut the tree of links into chains, each going on to its largest subtree; a path to the root meets few of them."""
    order = np.argsort(length, kind="stable").tolist()
    weight, largest, heavy = [1] * len(link), [0] * len(link), [0] * len(link)
    for state in reversed(order[1:]):
        parent = link[state]
        weight[parent] += weight[state]
        if weight[state] > largest[parent]:
            largest[parent], heavy[parent] = weight[state], state
    head = list(range(len(link)))
    for state in order[1:]:
        if heavy[link[state]] == state:
            head[state] = head[link[state]]
    return head


def runs_of(words: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a sequence of word numbers, by start, then period."""
    link, length, prefixes = _suffix_automaton(words)
    head = _chain_heads(link, length)
    # A chain's colours from its deep end up: (longest length of the segment, where it ended last).
    colours: dict[int, list[tuple[int, int]]] = {}
    ends: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes):
        colour_below = -1
        while state > 0:
            top, reach = head[state], length[state]
            segments = colours.setdefault(top, [])
            recoloured, covered = [], 0
            while segments and segments[-1][0] <= reach:
                recoloured.append(segments.pop())
                covered = recoloured[-1][0]
            if segments and covered < reach:
                recoloured.append((reach, segments[-1][1]))
            segments.append((reach, end))
            for longest, last_end in recoloured:
                period = end - last_end
                # A segment may go on in the chain below, where its longest suffix is.
                if last_end != colour_below and longest >= (MIN_PERIODS - 1) * period and longest + period >= MIN_WORDS:
                    ends[end + 1 - longest - period, period] = end + 1
            if recoloured:
                colour_below = recoloured[0][1]
            state = link[top]
    return sorted((start, end - start, period) for (start, period), end in ends.items())


def _candidates(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of the stretches that can hold a run, given the word hashes of several texts."""
    hashes, begin = arrays.shingle_hashes(words, at, _COUNTED)
    counts = np.diff(begin)
    stretch = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) + np.repeat(at[:-1] - begin[:-1], counts)
    while len(hashes):
        _, which, seen = np.unique(arrays.mix(hashes + arrays.mix(stretch.astype(np.uint64))), return_inverse=True, return_counts=True)
        frequent = seen[which] >= MIN_PERIODS - 1
        hashes, stretch, place = hashes[frequent], stretch[frequent], place[frequent]
        breaks = np.concatenate([np.ones(min(len(place), 1), bool), (np.diff(place) != 1) | (np.diff(stretch) != 0)])
        stretch = np.cumsum(breaks) - 1
        enough = np.bincount(stretch, minlength=1)[stretch] > MIN_WORDS - _COUNTED
        if frequent.all() and enough.all():
            return place[breaks], place[np.append(breaks[1:], True)] + _COUNTED
        hashes, stretch, place = hashes[enough], stretch[enough], place[enough]
    return np.zeros(0, np.int64), np.zeros(0, np.int64)


def _collapse(texts: pa.Array) -> pa.Array:
    rows = []
    for part in arrays.slices(texts):
        hashes, at = arrays.word_hashes(*arrays.text_bytes(part))
        first, last = _candidates(hashes, at)
        bounds = np.searchsorted(first, at)
        for number, text in enumerate(part.to_pylist()):
            words = (text or "").encode().split()
            runs = []
            for k in range(bounds[number], bounds[number + 1]):
                begin = int(first[k] - at[number])
                names: dict[bytes, int] = {}
                numbers = [names.setdefault(word, len(names)) for word in words[begin:int(last[k] - at[number])]]
                runs += [(start + begin, length, period) for start, length, period in runs_of(numbers)]
            kept = words
            if runs:
                drop = np.zeros(len(words), bool)
                for start, length, period in runs:
                    drop[start + period:start + length] = True
                kept = [word for word, gone in zip(words, drop.tolist(), strict=True) if not gone]
            rows.append({"runs": [{"start": s, "length": n, "period": p} for s, n, p in runs], "text": b" ".join(kept).decode()})
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    return pa.array(rows, pa.struct([("runs", pa.list_(run)), ("text", pa.string())]))


def collapse_runs(docs: DataFrame, text: str = "text", into: str = "periodic_runs") -> DataFrame:
    """Add a struct column: the ``runs`` of each text and its ``text`` with only the first period of each run.

    Words are split at ASCII white space and joined by one space in the result.  ``runs`` holds ``start`` (number of
    the first word, from 0), ``length`` and ``period`` in words, by start, then period.  Null and empty texts have no
    runs and an empty result.  A column named like ``into`` is replaced; all others stay.  Memory follows the longest
    stretch that may be a run, by about half a kilobyte a word.
    """
    return docs.withColumn(into, F.arrow_udf(_collapse, "runs array<struct<start long, length long, period long>>, text string")
                           .asNondeterministic()(text))


def run_summary(docs: DataFrame) -> DataFrame:
    """One row per document (``doc_id``, ``text``): number of runs, the longest one, and digests of all runs and of what is left.

    The longest run is null without runs; of equally long ones the first counts, then the one with the shortest period.
    """
    runs = F.col("periodic_runs.runs")
    longest = F.get(F.sort_array(F.transform(runs, lambda r: F.struct(
        (-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))), F.lit(0))
    listed = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (collapse_runs(docs).select("doc_id", F.size(runs).cast("long").alias("n_runs"), longest.alias("longest"),
                                       F.sha2(listed, 256).alias("runs_sha256"), F.sha2("periodic_runs.text", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "longest.start", "longest.length", "longest.period",
                    F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
