"""Exact copies of texts, by merging sorted runs of digests in a tree.

Each task sorts its digests into a run and keeps one row for each text: how many copies it has and which row comes
first.  Then runs are exchanged in rounds.  In each round every group of FAN_IN runs splits its texts among the
group's members by one more digit of their hash, and each member merges what it receives.  After the last round every
text is in one run, no run holds more than its share, and a text with millions of copies was one row in each run
from the start.  Texts themselves never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.llm.staging import staged

#: Each round deals digests out by so many more bits, and so merges FAN_IN runs at once.
DIGIT_BITS = 4
FAN_IN = 1 << DIGIT_BITS
#: Texts that hold over 1 / HOT_SHARE of all rows are fewer than HOT_SHARE, so they can be broadcast.
HOT_SHARE = 1000
RUN = "run long, digest binary, check long, id long, place long, n long"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text of a sorted run: its first id and place, and the sum of its copies.

    Rows are one text if both their digests and their checks are equal.  They come sorted with the first id first.
    The last text of a batch is held back, as the next batch may go on with it.
    """
    held: pa.RecordBatch | None = None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([b for b in (held, batch) if b is not None]).combine_chunks()
        digests = np.frombuffer(b"".join(rows["digest"].to_pylist()), np.uint64).reshape(len(rows), -1)
        keys = np.column_stack([digests, rows["run"].to_numpy().view(np.uint64), rows["check"].to_numpy().view(np.uint64)])
        first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
        at, n = rows.schema.get_field_index("n"), np.add.reduceat(rows["n"].to_numpy(), first)
        merged = rows.take(pa.array(first)).set_column(at, rows.schema.field(at), pa.array(n))
        merged = merged.combine_chunks().to_batches()[0]
        if len(merged) > 1:
            yield merged.slice(0, len(merged) - 1)
        held = merged.slice(len(merged) - 1)
    if held is not None:
        yield held


def _merged(runs: DataFrame) -> DataFrame:
    order = ["run", "digest", "check", F.col("id").asc_nulls_last(), "place"]
    return runs.sortWithinPartitions(*order).mapInArrow(_merge, RUN)


def first_copies(rows: DataFrame) -> DataFrame:
    """Each distinct text of ``rows`` (``digest``, ``check``, ``id``, ``place``): its first row and ``n`` copies.

    The first row is the one with the smallest id, nulls last, and of those the one with the smallest place.
    """
    numbered = rows.withColumn("run", F.spark_partition_id().cast("long")).withColumn("n", F.lit(1).cast("long"))
    last = numbered.select("run").agg(F.max("run")).first()[0] or 0
    rounds = 1
    while FAN_IN ** rounds <= last:
        rounds += 1
    width = FAN_IN ** rounds
    runs = _merged(numbered.withColumn("run", F.pmod("run", F.lit(width))).select("run", "digest", "check", "id", "place", "n"))
    for number in range(rounds):
        unit = FAN_IN ** number
        digit = F.shiftrightunsigned("check", DIGIT_BITS * number).bitwiseAND(F.lit(FAN_IN - 1))
        old = F.floor(F.col("run") / unit) % FAN_IN
        runs = _merged(runs.withColumn("run", (F.col("run") + (digit - old) * unit).cast("long")).repartition(width, "run"))
    return runs.drop("run")


def find_exact_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """For each row of ``docs``, which of the rows with an equal text stays.

    Texts are equal if they are the same after ``normalised``; null counts as empty, so null and empty texts form one
    group of copies.  Of each group the row with the smallest ``doc_id`` stays; null ids come last, and of rows that
    repeat an id only one stays.  Returns ``doc_id``, ``keep_id`` (id of the row that stays), ``group_size``, ``kept``
    and ``digest`` (SHA-256 of the normalised text).  Other columns of ``docs`` are not read.
    """
    plain = normalised(F.col(text))
    # Written, so that each row keeps its place however often a task is repeated.
    rows = staged(docs.select(F.col("doc_id").cast("long").alias("id"), plain.alias("plain"))
                  .select("id", F.unhex(F.sha2("plain", 256)).alias("digest"), F.xxhash64("plain").alias("check"),
                          F.monotonically_increasing_id().alias("place")), "text_digests")
    texts = staged(first_copies(rows).withColumnsRenamed({"id": "keep_id", "place": "keep_place", "n": "group_size"}), "distinct_texts")
    # A text in a large part of all rows would fill one task of a join by digest.
    hot = F.col("group_size") * HOT_SHARE > rows.count()
    key = ["digest", "check"]
    few = F.broadcast(texts.where(hot))
    joined = rows.join(few, key).unionByName(rows.join(few, key, "left_anti").join(texts.where(~hot), key))
    return joined.select(F.col("id").alias("doc_id"), "keep_id", "group_size", (F.col("place") == F.col("keep_place")).alias("kept"), "digest")
