"""Quality rules: surface counts, and a likelihood ratio between trusted and raw text.

Two multinomials over hashed word n-grams (one and two words) are counted: one over all documents,
one over trusted ones.  A document's score is the mean over its n-grams of
``log p(trusted) - log p(raw)``, so length doesn't matter.  The same threshold holds for every
document; it is set between the scores of good and bad labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.llm import arrays
from payledger.llm.staging import limit_batches

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = b"#*$%&|<>"
#: n-grams are hashed into this many buckets, which bounds the model to a few MB.
BUCKETS = 1 << 18
#: The trusted text and the threshold come from at most so many labelled documents.
LABELLED_SAMPLE = 20_000
#: Share of the raw distribution in the smoothed trusted one.  It bounds what an n-gram costs that no
#: trusted document holds: log(0.5).
SMOOTHING = 0.5

FEATURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"


@dataclass(frozen=True)
class QualityModel:
    """Log ratio per n-gram bucket, and the least score that is kept."""

    log_ratio: np.ndarray
    threshold: float


def _ngram_buckets(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a slice's single words and word pairs, and the text that each belongs to."""
    pairs, pairs_at = arrays.shingle_hashes(words, at, 2)
    rows = np.arange(len(at) - 1)
    owner = np.concatenate([np.repeat(rows, np.diff(at)), np.repeat(rows, np.diff(pairs_at))])
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    return (np.concatenate([words, pairs]) >> shift).astype(np.int64), owner


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        rows = pa.Table.from_batches([batch]).combine_chunks()
        if not len(rows):
            continue
        good = rows["trusted"].to_numpy()
        begin = 0
        for part in arrays.slices(rows["text"].chunk(0)):
            buckets, owner = _ngram_buckets(*arrays.word_hashes(*arrays.text_bytes(part)))
            raw += np.bincount(buckets, minlength=BUCKETS)
            trusted += np.bincount(buckets[good[begin:begin + len(part)][owner]], minlength=BUCKETS)
            begin += len(part)
    seen = np.flatnonzero(raw)
    for k in range(0, len(seen), 1 << 16):
        some = seen[k:k + (1 << 16)]
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(raw[some]), pa.array(trusted[some])],
                                         names=["bucket", "raw", "trusted"])


def _repeated_words(runs: np.ndarray) -> int:
    """Words covered by runs that occur at least twice in one text."""
    if len(runs) < 2:
        return 0
    _, first, counts = np.unique(runs, return_inverse=True, return_counts=True)
    if len(counts) == len(runs):
        return 0
    edges = np.zeros(len(runs) + WINDOW, np.int64)
    repeated = np.flatnonzero(counts[first] > 1)
    edges[repeated] += 1
    edges[repeated + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").encode().split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _features(texts: pa.Array, log_ratio: np.ndarray) -> pa.Array:
    is_char = np.array([b & 0xC0 != 0x80 and b not in arrays.SPACES for b in range(256)])
    is_symbol = np.array([b in SYMBOLS for b in range(256)])
    columns: list[list[np.ndarray]] = [[] for _ in range(6)]
    for part in arrays.slices(texts):
        data, bounds = arrays.text_bytes(part)
        words, at = arrays.word_hashes(data, bounds)
        buckets, owner = _ngram_buckets(words, at)
        total = np.bincount(owner, log_ratio[buckets], minlength=len(part))
        runs, begin = arrays.shingle_hashes(words, at, WINDOW)

        def per_text(flags: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags[data])])[bounds])

        for column, values in zip(columns, (
                np.diff(at), per_text(is_char), per_text(is_symbol),
                np.array([_repeated_lines(x) for x in part.to_pylist()], np.int64),
                np.array([_repeated_words(runs[begin[i]:begin[i + 1]]) for i in range(len(part))], np.int64),
                total / np.maximum(np.bincount(owner, minlength=len(part)), 1)), strict=True):
            column.append(values)
    names = [field.split()[0] for field in FEATURES.split(", ")]
    kinds = [np.int64] * 5 + [np.float64]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([np.zeros(0, kind), *column]).astype(kind))
         for kind, column in zip(kinds, columns, strict=True)], names=names)


def _scored(docs: DataFrame, log_ratio: np.ndarray, into: str) -> DataFrame:
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(log_ratio)

    @F.arrow_udf(FEATURES)
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _features(texts, shared.value)

    return docs.withColumn(into, features.asNondeterministic()("text"))


def _best_threshold(good: np.ndarray, bad: np.ndarray) -> float:
    """The middle of the widest gap between neighbouring scores that makes the fewest errors.

    Losing a good document counts ten times as much as keeping a bad one.  Without bad examples
    nothing is rejected.
    """
    if not len(bad) or not len(good):
        return float("-inf")
    scores = np.unique(np.concatenate([good, bad]))
    cuts = np.concatenate([[scores[0] - 1], (scores[1:] + scores[:-1]) / 2])
    gaps = np.concatenate([[0.0], np.diff(scores)])
    errors = (10 * np.searchsorted(np.sort(good), cuts) / len(good)
              + 1 - np.searchsorted(np.sort(bad), cuts) / len(bad))
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    return float(cuts[best[np.argmax(gaps[best])]])


def fit_quality_model(docs: DataFrame, labels: DataFrame, labelled_sample: int = LABELLED_SAMPLE) -> QualityModel:
    """Count both multinomials and set the threshold.

    The raw counts cover every document.  Labels (``doc_id``, ``quality``, ``toxic``) are taken from
    at most ``labelled_sample`` rows, chosen by a hash of the id; null labels and ids are left out.
    Trusted means quality 1 and not toxic.  Half of the trusted documents are counted; the others
    only set the threshold, so it holds for text the counts haven't seen.  Without trusted or without
    poor documents only the surface rules reject.
    """
    sample = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_sample).collect())
    trusted = [r.doc_id for r in sample if r.quality == 1 and r.toxic != 1]
    poor = [r.doc_id for r in sample if r.quality == 0]
    groups = docs.sparkSession.sparkContext.broadcast(
        {"counted": trusted[::2], "held out": trusted[1::2], "poor": poor})

    @F.arrow_udf("string")
    def group(ids: pa.Array) -> pa.Array:
        found = np.full(len(ids), None, object)
        for name, members in groups.value.items():
            found[pc.is_in(ids, pa.array(members, pa.int64())).to_numpy(zero_copy_only=False)] = name
        return pa.array(found, pa.string())

    marked = docs.select("text", group(F.col("doc_id").cast("long")).alias("group"))
    counts = (marked.select("text", F.col("group").eqNullSafe("counted").alias("trusted"))
              .mapInArrow(_counts, "bucket long, raw long, trusted long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).toPandas())
    raw, good = np.ones(BUCKETS), np.zeros(BUCKETS)
    raw[counts["bucket"]] += counts["raw"]
    good[counts["bucket"]] += counts["trusted"]
    background = raw / raw.sum()
    share = (1 - SMOOTHING) * good / max(good.sum(), 1) + SMOOTHING * background
    log_ratio = np.log(share) - np.log(background) if good.any() else np.zeros(BUCKETS)
    scores = (_scored(marked.where("group in ('held out', 'poor')"), log_ratio, "found")
              .select("group", "found.score", "found.n_words").where(F.col("n_words") >= MIN_WORDS).toPandas())
    return QualityModel(log_ratio, _best_threshold(scores["score"][scores["group"] == "held out"].to_numpy(),
                                                   scores["score"][scores["group"] == "poor"].to_numpy()))


def judge_quality(docs: DataFrame, model: QualityModel, into: str = "quality_rules") -> DataFrame:
    """Add a struct column with every document's counts, score and verdict.

    Its fields are those of ``FEATURES``, then ``base_failed`` (under ten words, or over a fifth of
    the words in repeated five-word windows) and ``kept``.  Null and empty texts have no words and
    fail.  A column named like ``into`` is replaced; other columns stay.
    """
    found = F.col(into)
    failed = ((found["n_words"] < MIN_WORDS)
              | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"]))
    return (_scored(docs, model.log_ratio, into)
            .withColumn(into, found.withField("base_failed", failed)
                        .withField("kept", ~failed & (found["score"] >= model.threshold))))
