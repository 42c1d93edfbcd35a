"""Packing tokenised documents into training sequences of a fixed length.

How full the sequences get depends only on how many pieces there are of each length, so the plan is
made on those counts: at most one row per length.  Pieces over a third of a sequence are matched
first, at most two to a sequence; smaller ones fill the tightest gap left.  Every piece then looks up
its place by its rank among pieces of equal length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payledger.llm.bpe import share_vocabulary, tokenizer
from payledger.llm.staging import staged

SEQUENCE_TOKENS = 2048
#: The id after each document's last token.
END_ID = 0
#: Pieces of one length are ranked in so many shares, so that a frequent length isn't one task's work.
RANK_SHARES = 256


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Each row is a run of places: piece length, rank of the first piece, number of pieces, first
    sequence, offset.  Piece ``rank + i`` goes to sequence ``first + i``.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    left, placed = dict(counts), defaultdict(int)
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)
    gaps: list[int] = []
    used = 0

    def place(length: int, n: int, sequence: int, offset: int) -> None:
        runs.append((length, placed[length], n, sequence, offset))
        placed[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if not free[gap]:
                insort(gaps, gap)
            free[gap].append((sequence, n))

    large = sorted(length for length, n in counts.items() if 3 * length > capacity and n)
    while large:
        length = large[-1]
        fitting = bisect_left(large, capacity - length + 1) - 1
        partner = large[fitting] if fitting >= 0 else 0
        if partner == length and left[length] == 1:
            partner = large[fitting - 1] if fitting else 0
        n = left[length] // 2 if partner == length else min(left[length], left[partner]) if partner else left[length]
        place(length, n, used, 0)
        if partner:
            place(partner, n, used, length)
        leave(capacity - length - partner, used, n)
        used += n
        large = [x for x in large if left[x]] if not left[length] or partner and not left[partner] else large
    for length in sorted((x for x, n in left.items() if n), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                sequence, n = free[gap].pop()
                if not free[gap]:
                    gaps.pop(at)
                taken = min(n, left[length])
                place(length, taken, sequence, capacity - gap)
                leave(gap, sequence + taken, n - taken)
                leave(gap - length, sequence, taken)
            else:
                each = min(capacity // length, left[length])
                n = left[length] // each
                for k in range(each):
                    place(length, n, used, k * length)
                leave(capacity - each * length, used, n)
                used += n
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def cut_documents(docs: DataFrame, vocabulary_path: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of every document: its token ids, then ``END_ID``.

    Only documents longer than a sequence are cut; their first piece is the shorter one.  Returns
    ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32``.  A null text is empty, so
    its one piece is the end id alone.
    """
    vocabulary = share_vocabulary(docs.sparkSession, vocabulary_path)

    @F.arrow_udf("array<struct<piece int, start long, length long, ids_crc32 long>>")
    def pieces(texts: pa.Array) -> pa.Array:
        tokens, rows = tokenizer(vocabulary), []
        for text in texts.to_pylist():
            ids = np.append(tokens.encode(text or ""), np.uint32(END_ID)).astype("<u4")
            first = len(ids) % capacity or capacity
            bounds = [0, *range(first, len(ids) + 1, capacity)]
            rows.append([{"piece": k, "start": a, "length": b - a, "ids_crc32": crc32(ids[a:b].tobytes())}
                         for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))])
        return pa.array(rows, pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()),
                                                  ("length", pa.int64()), ("ids_crc32", pa.int64())])))

    return docs.select("doc_id", F.explode(pieces("text")).alias("p")).select("doc_id", "p.*")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences have no gaps between pieces.  ``pieces`` must be a written table, since it is read twice.
    """
    keys = [c for c in pieces.columns if c != "length"]
    shared = pieces.withColumn("_share", F.pmod(F.xxhash64(*keys), F.lit(RANK_SHARES)))
    sizes = shared.groupBy("length", "_share").count()
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.withColumn("_first", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(plan_sequences(counts, capacity))

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        order = plan.value[:, 0] << 44 | plan.value[:, 1]
        run = plan.value[np.searchsorted(order, length << 44 | rank, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 3] + rank - run[:, 1]), pa.array(run[:, 4])],
                                          names=["sequence_id", "offset"])

    number = F.row_number().over(Window.partitionBy("length", "_share").orderBy(*keys))
    return (shared.withColumn("_number", number).join(firsts, ["length", "_share"])
            .withColumn("_place", place("length", F.col("_first") + F.col("_number") - 1))
            .select(*pieces.columns, "_place.*"))


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut and pack all documents; see ``cut_documents`` and ``pack_pieces``."""
    return pack_pieces(staged(cut_documents(docs, vocabulary_path, capacity), "pieces"), capacity)
