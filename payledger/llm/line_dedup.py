"""Removal of lines that many documents share, such as navigation, notices and licence lines.

Only lines that the corpus-wide filter suspects of repeating leave their task, as 16-byte digests of
their normalised text.  They are counted exactly, and only then removed.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.llm.repeats import contained, repeated_filter
from payledger.llm.staging import staged
from payledger.session import shared_dir

MIN_DOCS = 10
LINE_FILTER_BITS = 1 << 26


def _digest(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without outer white space, A-Z read as a-z; None if it is too short."""
    key = line.strip().lower()
    if not key or min_chars > 1 and len(key.decode()) < min_chars:
        return None
    return blake2b(key, digest_size=16).digest()


def _first_lines(text: str | None, min_chars: int) -> dict[bytes, int]:
    """Each distinct key of a text, and the number of the line where it comes first."""
    found: dict[bytes, int] = {}
    for number, line in enumerate((text or "").encode().split(b"\n")):
        if (key := _digest(line, min_chars)) is not None:
            found.setdefault(key, number)
    return found


def _hashes(keys: dict[bytes, int]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = 1, keep_first: bool = False,
                        filter_bits: int = LINE_FILTER_BITS, into: str = "line_dedup") -> DataFrame:
    """Remove every line whose key is found in at least ``min_docs`` documents.

    The key is the line without outer white space, with A-Z read as a-z; keys under ``min_chars``
    characters are never removed.  With ``keep_first`` the line stays where it comes first: in the
    document with the smallest ``doc_id``, at its first place there.  The struct column ``into`` gets
    ``text`` (what stays), ``n_lines`` (before) and ``n_dropped``; a column of that name is replaced.

    A null text is one empty line.  Each row counts as a document, also if its ``doc_id`` is null or
    repeats.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    if min_docs < 2:
        raise ValueError("a repeated line is in two documents at least")
    suspected = spark.sparkContext.broadcast(repeated_filter(
        docs.select("text"), lambda part: (_hashes(_first_lines(x, min_chars)) for x in part.to_pylist()), filter_bits))

    @F.arrow_udf("array<struct<digest binary, line int>>")
    def suspects(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            keys = _first_lines(text, min_chars)
            rows.append([{"digest": key, "line": line} for (key, line), seen
                         in zip(keys.items(), contained(suspected.value, _hashes(keys)), strict=True) if seen])
        return pa.array(rows, pa.list_(pa.struct([("digest", pa.binary()), ("line", pa.int32())])))

    lines = (docs.select("doc_id", F.explode(suspects("text")).alias("found"))
             .select("doc_id", "found.digest", "found.line").checkpoint())
    first = F.min(F.struct("doc_id", "line")) if keep_first else F.lit(None).cast("int")
    # Written, so that joining it to a line that a third of all documents hold is broadcast or split.
    repeated = staged(lines.groupBy("digest").agg(F.count("*").alias("n_docs"), first.alias("first"))
                      .where(F.col("n_docs") >= min_docs).drop("n_docs"), "repeated_lines")
    stays = (F.when(F.col("first.doc_id").eqNullSafe(F.col("doc_id")), F.col("first.line"))
             if keep_first else F.lit(None).cast("int"))
    drops = (lines.join(repeated, "digest").groupBy(F.col("doc_id").alias("_drop_id"))
             .agg(F.collect_set(F.struct("digest", stays.alias("stays"))).alias("_drops")))

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def without(texts: pa.Array, all_drops: pa.Array) -> pa.Array:
        rows = []
        for text, dropped in zip(texts.to_pylist(), all_drops.to_pylist(), strict=True):
            lines = (text or "").encode().split(b"\n")
            kept = lines
            if dropped:
                stays_at = {x["digest"]: x["stays"] for x in dropped}
                kept = [line for number, line in enumerate(lines)
                        if (key := _digest(line, min_chars)) not in stays_at or stays_at[key] == number]
            rows.append({"text": b"\n".join(kept).decode(), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
        return pa.array(rows, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

    # Not deterministic to Spark, so that a filter on the result doesn't split every text a second time.
    return (docs.join(drops, docs["doc_id"].eqNullSafe(drops["_drop_id"]), "left")
            .withColumn(into, without.asNondeterministic()("text", "_drops")).drop("_drop_id", "_drops"))
