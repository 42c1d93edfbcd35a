"""Personal data in texts: fixed forms, and identifiers that their context gives away.

E-mail addresses, IP addresses, card and phone numbers are found by form.  Together with long hexadecimal
keys they are the seeds of a graph between patterns and instances.  A pattern is what stands next to an
instance: the two words before it, the word before, or the word after.  A pattern scores high if most of
its uses in the corpus are beside known or well-scored instances, and an instance if its patterns do.  So
what one round finds brings in new patterns in the next.  Confident patterns mark further identifiers that
no fixed form describes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.llm import arrays, repeats
from payledger.llm.staging import staged

KINDS = ("email", "ip", "card", "phone")
#: Kind of the spans that only their context gives away.
BY_CONTEXT = "identifier"
ROUNDS = 3
#: A pattern's words lie within this many characters of the instance.
REACH = 256
#: A confident pattern is beside personal data in this share of its uses, and beside so many different instances.
MIN_CONFIDENCE = 0.6
MIN_INSTANCES = 3
CONTEXT_FILTER_BITS = 1 << 26

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Tried at the first digit of a run only, and never taken back, so that long runs of digits take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_IDENTIFIER = re.compile(r"(?<!\S)\S*[0-9]\S*")
_KEY = re.compile(r"[0-9a-fA-F]{32,}")
_OUTER = ".,;:!?\"'()[]{}<>*#$%&|="
_SPACES = " \t\n\v\f\r"
_SPAN = "struct<kind: string, start: long, end: long>"
_USE = "struct<instance: string, start: long, end: long, by_form: boolean, known: boolean, patterns: array<long>>"
_SPAN_TYPE = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """An address begins as far left of its @ as allowed characters reach."""
    after, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            after = found.end()
            yield start, after
        at = text.find("@", max(at + 1, after))


def _passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_by_form(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end in code points) ordered by start, then by kind as in ``KINDS``."""
    spans = [("email", *span) for span in _emails(text)]
    if _DIGITS.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGITS.findall(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _candidates(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """Words with four digits or more that no span touches, in order."""
    if not _DIGITS.search(text):
        return
    ahead, covered = 0, 0
    for m in _IDENTIFIER.finditer(text):
        word = m[0].rstrip(_OUTER)
        start, word = m.start() + len(word) - len(word.lstrip(_OUTER)), word.lstrip(_OUTER)
        end = start + len(word)
        while ahead < len(spans) and spans[ahead][1] < end:
            covered = max(covered, spans[ahead][2])
            ahead += 1
        if covered <= start and len(_DIGITS.findall(word)) >= 4:
            yield word, start, end


def _beside(text: str, start: int, end: int) -> tuple[str, str, str]:
    """Two words before a place, one before, one after; empty where there are too few words within ``REACH``."""
    before, after = text[max(0, start - REACH):start], text[end:end + REACH]
    words = before.encode().split()
    if words and before[-1] not in _SPACES:
        words.pop()
    if words and start > REACH and before[0] not in _SPACES:
        words.pop(0)
    rest = after.encode().split()
    if rest and after[0] not in _SPACES:
        rest.pop(0)
    if len(rest) == 1 and len(text) > end + REACH:
        rest.pop(0)
    return b" ".join(words[-2:] if len(words) > 1 else []).decode(), b"".join(words[-1:]).decode(), b"".join(rest[:1]).decode()


def _pattern_numbers(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of all two-word patterns before, one-word patterns before, and one-word patterns after, in hashed texts."""
    return arrays.shingle_hashes(words, at, 2)[0], arrays.mix(words, 1), arrays.mix(words, 2)


def _numbered(texts: list[str], side: int) -> list[int | None]:
    """The pattern number of each text that isn't empty."""
    words, at = arrays.word_hashes(*arrays.text_bytes(pa.array(texts, pa.string())), lower=True)
    numbers = iter(_pattern_numbers(words, at)[side].view(np.int64).tolist())
    return [next(numbers) if text else None for text in texts]


def _scan(texts: pa.Array) -> pa.Array:
    rows, uses, beside = [], [], []
    for text in texts.to_pylist():
        text = text or ""
        spans = find_by_form(text)
        found = [(text[a:b], a, b, True, True) for _, a, b in spans]
        found += [(word, a, b, False, _KEY.fullmatch(word) is not None) for word, a, b in _candidates(text, spans)]
        beside += [_beside(text, a, b) for _, a, b, *_ in found]
        own = [dict(zip(("instance", "start", "end", "by_form", "known"), use, strict=True)) for use in found]
        uses += own
        rows.append({"spans": [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans], "uses": own})
    for use, *patterns in zip(uses, *[_numbered([b[side] for b in beside], side) for side in range(3)], strict=True):
        use["patterns"] = patterns
    use_type = pa.struct([("instance", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_form", pa.bool_()),
                          ("known", pa.bool_()), ("patterns", pa.list_(pa.int64()))])
    return pa.array(rows, pa.struct([("spans", pa.list_(_SPAN_TYPE)), ("uses", pa.list_(use_type))]))


def _pattern_totals(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each pattern occurs in all texts, whatever is beside it.  Each task adds up its own counts first."""
    known = texts.sparkSession.sparkContext.broadcast(repeats.membership_filter(patterns, CONTEXT_FILTER_BITS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        held, size = [totals], 0

        def added_up() -> tuple[np.ndarray, np.ndarray]:
            names, which = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
            return names, np.bincount(which, np.concatenate([h[1] for h in held]), len(names)).astype(np.int64)

        for batch in batches:
            for part in arrays.slices(batch.column(0)):
                for numbers in _pattern_numbers(*arrays.word_hashes(*arrays.text_bytes(part), lower=True)):
                    found, n = np.unique(numbers[repeats.contained(known.value, arrays.mix(numbers))], return_counts=True)
                    held.append((found, n))
                    size += len(found)
                if size > 1 << 20:
                    held, size = [added_up()], 0
        names, counts = added_up()
        for k in range(0, len(names), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(names[k:k + (1 << 16)].view(np.int64)), pa.array(counts[k:k + (1 << 16)])],
                                             names=["pattern", "total"])

    return texts.mapInArrow(count, "pattern long, total long").groupBy("pattern").agg(F.sum("total").alias("total"))


def _scored_patterns(edges: DataFrame) -> DataFrame:
    """Each pattern's confidence; 0 if it is beside too few good instances."""
    share = F.sum(F.col("score") * F.col("n")) / F.greatest(F.max("total"), F.sum("n"))
    enough = F.count_if(F.col("score") >= MIN_CONFIDENCE) >= MIN_INSTANCES
    return edges.groupBy("pattern").agg(F.when(enough, share).otherwise(0.0).alias("confidence"))


def confident_patterns(texts: DataFrame, uses: DataFrame) -> DataFrame:
    """Patterns that are mostly beside personal data, scored over ``ROUNDS`` rounds.

    ``uses`` holds ``instance``, ``known`` and ``patterns`` for every identifier-like word.  An instance scores by
    the kind of pattern that suits it best, averaged over all of its uses, so a number that is an identifier once
    and a year elsewhere stays low.
    """
    every = (uses.select("instance", "known", F.posexplode("patterns").alias("side", "pattern")).where("pattern is not null")
             .groupBy("side", "pattern", "instance").agg(F.count("*").alias("n"), F.max("known").alias("known")))
    every = staged(every, "pii_edges")
    # A pattern beside fewer instances can't become confident, but its uses count for the instances.
    frequent = every.groupBy("pattern").agg(F.count("*").alias("k")).where(F.col("k") >= MIN_INSTANCES).select("pattern")
    frequent = staged(frequent, "pii_patterns")
    n_uses = every.groupBy("instance", "side").agg(F.sum("n").alias("n_uses"))
    edges = staged(every.join(_pattern_totals(texts, frequent), "pattern").join(n_uses, ["instance", "side"]), "pii_graph")
    scored = edges.withColumn("score", F.col("known").cast("double"))
    for _ in range(ROUNDS):
        found = (edges.join(_scored_patterns(scored), "pattern").groupBy("instance", "side")
                 .agg((F.sum(F.col("confidence") * F.col("n")) / F.max("n_uses")).alias("found"))
                 .groupBy("instance").agg(F.max("found").alias("found")))
        scored = edges.join(found, "instance").withColumn(
            "score", F.when(F.col("known"), 1.0).otherwise(F.col("found"))).drop("found").checkpoint()
    return _scored_patterns(scored).where(F.col("confidence") >= MIN_CONFIDENCE).select("pattern")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``spans`` (kind, start, end in code points) of every row.

    Spans come in order of start; those found by form come before the ``identifier`` spans that their
    context gives away at the same start.  Null and empty texts have none.  Rows with a repeated id
    are told apart by the hash of their text.
    """
    scan = F.arrow_udf(_scan, f"struct<spans: array<{_SPAN}>, uses: array<{_USE}>>")
    scanned = staged(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), scan("text").alias("s"))
                     .select("doc_id", "text_hash", "s.spans", "s.uses"), "pii_scan")
    uses = scanned.select("doc_id", "text_hash", F.explode("uses").alias("use")).select("doc_id", "text_hash", "use.*")
    found = (uses.where("not by_form").select("doc_id", "text_hash", "start", "end", F.explode("patterns").alias("pattern"))
             .join(confident_patterns(docs.select("text"), uses), "pattern")
             .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
             .agg(F.collect_set(F.struct(F.lit(BY_CONTEXT).alias("kind"), "start", "end")).alias("more")))
    both = F.concat("spans", F.coalesce("more", F.array().cast(f"array<{_SPAN}>")))
    order = F.array_sort(F.transform(both, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, (*KINDS, BY_CONTEXT))), s["kind"]).alias("rank"),
        s["kind"].alias("kind"), s["end"].alias("end"))))
    spans = F.transform(order, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return (scanned.drop("uses").join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
            .select("doc_id", "text_hash", spans.alias("spans")))


def _masked(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
    rows = []
    for text, spans in zip(texts.to_pylist(), all_spans.to_pylist(), strict=True):
        parts, at = [], 0
        for span in spans or []:
            if span["start"] >= at:
                parts += [text[at:span["start"]], f"[{span['kind'].upper()}]"]
            at = max(at, span["end"])
        rows.append("".join([*parts, text[at:]]) if parts else text)
    return pa.array(rows, pa.string())


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with each span in ``text`` replaced by its kind, such as ``[EMAIL]``."""
    found = (find_personal_data(docs).where(F.size("spans") > 0)
             .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
             .dropDuplicates(["_id", "_hash"]))
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_hash"])
    masked = F.arrow_udf(_masked, "string")(docs["text"], found["_spans"])
    return docs.join(found, same, "left").select(*[masked.alias(c) if c == "text" else docs[c] for c in docs.columns])
