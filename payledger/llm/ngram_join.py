"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two sets that are similar enough share a token among the first few of each, under any order of all
tokens.  Candidates must do so under several orders, each of which puts frequent shingles last.  They
are found by a join on the tokens of the first order; the others are tested pair by pair, so that only
one order's tokens are shuffled.
Documents with the same set are one node from the start, and of tokens that the same nodes share only
the first is kept.  Links are verified in two passes: first each node against the smallest node of its
tokens, which joins large groups with few comparisons, then all remaining candidates whose groups
differ.  So no link between groups is missed, though pairs within a group aren't all compared.

The first token that two sets share also bounds how much they share: no more than either has left
from there on.  Candidates that can't reach the threshold by this bound are never formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payledger.llm import arrays, repeats
from payledger.llm.components import connected_components
from payledger.llm.staging import limit_batches, staged

SHINGLE_WORDS = 5
MIN_PERCENT = 75
ORDERS = 2
#: Cells of the frequency table that orders shingles.  Any values give right results.
FREQUENCY_CELLS = 1 << 24
ID_FILTER_BITS = 1 << 26


def _set_id(shingles: np.ndarray) -> int | None:
    """One 64-bit fingerprint for a whole set; None for the empty one."""
    return int(arrays.mix(arrays.mix(shingles, 99).sum(keepdims=True), len(shingles)).view(np.int64)[0]) if len(shingles) else None


def _prefix(shingles: np.ndarray, classes: np.ndarray, min_percent: int, order: int = 0) -> np.ndarray:
    """The first tokens under an order, in turn, of which a similar set must hold at least one."""
    if not len(shingles):
        return shingles
    length = len(shingles) - -(-min_percent * len(shingles) // 100) + 1
    cells = (shingles >> np.uint64(64 - FREQUENCY_CELLS.bit_length() + 1)).astype(np.int64)
    ranks = classes[cells].astype(np.uint64) << np.uint64(58) | (arrays.mix(shingles, order + 1) >> np.uint64(6))
    return np.sort(np.partition(ranks, length - 1)[:length])


def _outline(shingles: np.ndarray, classes: np.ndarray, min_percent: int) -> np.ndarray:
    """The set's size, a bitmap in which each shingle turns one bit over, and its first tokens under all
    orders but the first, in 32 bits each.
    """
    bits = 8 * _bitmap_bytes(len(shingles))
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    others = [_prefix(shingles, classes, min_percent, order).astype(np.uint32) for order in range(1, ORDERS)]
    return np.concatenate([np.array([len(shingles)], np.int64).view(np.uint8), np.packbits(odd.astype(np.uint8)),
                           *[tokens.view(np.uint8) for tokens in others]])


def _bitmap_bytes(size: int) -> int:
    return max(64, 1 << (2 * size - 1).bit_length()) // 8


def _may_be_similar(x: np.ndarray, y: np.ndarray, min_percent: int) -> bool:
    """False only if the sets share no first token under some order, or differ too much.

    Every bit that differs stands for a shingle that one of them lacks.
    """
    sizes = [int(v[:8].view(np.int64)[0]) for v in (x, y)]
    ends = [8 + _bitmap_bytes(size) for size in sizes]
    orders = [v[end:].copy().view(np.uint32).reshape(ORDERS - 1, -1) for v, end in zip((x, y), ends, strict=True)]
    if not all(np.isin(a, b).any() for a, b in zip(*orders, strict=True)):
        return False
    x, y = sorted((x[8:ends[0]], y[8:ends[1]]), key=len)
    bits = np.unpackbits(y).reshape(-1, 8 * len(x))
    differing = int(np.count_nonzero(np.bitwise_xor.reduce(bits, axis=0) ^ np.unpackbits(x)))
    return 100 * (sum(sizes) - differing) >= min_percent * (sum(sizes) + differing)


def _are_similar(x: np.ndarray, y: np.ndarray, min_percent: int) -> bool:
    x, y = x.view(np.uint64), y.view(np.uint64)
    both = len(x) + len(y)
    shared = both - len(np.unique(np.concatenate([x, y])))
    return 100 * shared >= min_percent * (both - shared)


def _passing(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, size: int, name: str,
             describe: Callable[[np.ndarray], np.ndarray], test: Callable[[np.ndarray, np.ndarray], bool]) -> DataFrame:
    """Pairs of nodes whose descriptions pass a test.  Only the sets of these nodes are built."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select("first_doc")
    known = docs.sparkSession.sparkContext.broadcast(repeats.membership_filter(needed, ID_FILTER_BITS))

    @F.arrow_udf("struct<node: long, found: binary>")
    def described(ids: pa.Array, texts: pa.Array) -> pa.Array:
        wanted = repeats.contained(known.value, repeats.key_hashes(ids))
        found: list[dict | None] = [None] * len(ids)
        sets = arrays.shingle_sets(texts.filter(pa.array(wanted)), size)
        for row, shingles in zip(np.flatnonzero(wanted), sets, strict=True):
            if len(shingles):
                found[row] = {"node": _set_id(shingles), "found": describe(shingles).tobytes()}
        return pa.array(found, pa.struct([("node", pa.int64()), ("found", pa.binary())]))

    @F.arrow_udf("boolean")
    def passes(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([test(*(np.frombuffer(v.as_buffer(), np.uint8) for v in pair)) for pair in zip(left, right, strict=True)], pa.bool_())

    sets = staged(docs.select(described.asNondeterministic()(F.col("doc_id").cast("long"), "text").alias("s"))
                  .where("s.node is not null").select("s.*"), f"{name}_sets")
    return staged(pairs.join(sets.select(F.col("node").alias("a"), F.col("found").alias("x")), "a")
                  .join(sets.select(F.col("node").alias("b"), F.col("found").alias("y")), "b")
                  .where(passes("x", "y")).select("a", "b").distinct(), name)


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, size: int, min_percent: int, classes: Broadcast) -> DataFrame:
    """Pairs of nodes whose sets are similar enough: by size, then by outlines, then exactly."""
    ends = [nodes.select(F.col("node").alias(end), F.col("n_shingles").alias(f"n_{end}")) for end in ("a", "b")]
    near = staged(pairs.join(ends[0], "a").join(ends[1], "b")
                  .where(100 * F.least("n_a", "n_b") >= min_percent * F.greatest("n_a", "n_b")).select("a", "b"), "join_near")
    likely = _passing(near, docs, nodes, size, "join_likely", lambda shingles: _outline(shingles, classes.value, min_percent),
                      lambda x, y: _may_be_similar(x, y, min_percent))
    return _passing(likely, docs, nodes, size, "join_links", lambda shingles: shingles, lambda x, y: _are_similar(x, y, min_percent))


def _first_of_each_group(postings: DataFrame, min_percent: int) -> DataFrame:
    """For each set of nodes that share tokens, the first of these tokens, and the smallest node as ``leader``.

    Tokens that come too late in every node are left out: in the smaller set of a similar pair, the
    first shared token comes early.
    """
    return (postings.groupBy("token").agg(
                F.min("node").alias("leader"), F.max("node").alias("last"), F.count("*").alias("n_rows"),
                F.bit_xor(F.xxhash64("node")).alias("mixed"), F.sum(F.hash("node").cast("long")).alias("total"),
                F.max(_comes_early(min_percent)).alias("early"))
            .where("leader < last and early")
            .groupBy("leader", "last", "n_rows", "mixed", "total").agg(F.min("token").alias("token"))
            .select("token", "leader"))


def _comes_early(min_percent: int) -> Column:
    return (100 + min_percent) * F.col("left") >= 2 * min_percent * F.col("size")


def _can_be_similar(min_percent: int) -> Column:
    """Whether nodes ``a`` and ``b`` have enough left from a shared token on, if it is their first."""
    return (100 + min_percent) * F.least("left_a", "left_b") >= min_percent * (F.col("size_a") + F.col("size_b"))


def _side(postings: DataFrame, end: str, *columns: str) -> DataFrame:
    return postings.select("token", F.col("node").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in ("size", "left", *columns)])


def _across_groups(split: DataFrame, min_percent: int) -> DataFrame:
    """Candidates from different groups, the smaller set as ``a``; the largest group of a token isn't paired with itself."""
    outside = F.col("label") != F.col("largest")
    early = split.where(_comes_early(min_percent))
    fits = (F.col("size_a") <= F.col("size_b")) & (F.col("label_a") != F.col("label_b")) & _can_be_similar(min_percent)

    def paired(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        return (_side(smaller, "a", "label").join(_side(larger, "b", "label"), "token").where(fits)
                .select("a", "b"))

    return paired(early.where(outside), split).unionByName(paired(early.where(~outside), split.where(outside)))


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
                    filter_bits: int = repeats.FILTER_BITS) -> DataFrame:
    """Class of every document under links of Jaccard similarity of at least ``min_percent`` percent.

    A document's set holds its distinct runs of ``size`` words (ASCII white space parts words, A-Z
    read as a-z); with fewer words the whole sequence is its one shingle.  Returns one row per row of
    ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by
    links.  Null and empty texts have no shingles and no links.  Rows with a null id take part, and
    get their class's smallest id.  Shingles and sets are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    limit_batches(spark)

    @F.arrow_udf("struct<n_shingles: long, node: long>")
    def summary(batch: pa.Array) -> pa.Array:
        return pa.array([{"n_shingles": len(s), "node": _set_id(s)} for s in arrays.shingle_sets(batch, size)],
                        pa.struct([("n_shingles", pa.int64()), ("node", pa.int64())]))

    members = staged(docs.select("doc_id", summary("text").alias("s")).select(
        "doc_id", "s.n_shingles", F.coalesce("s.node", F.xxhash64("doc_id")).alias("node")), "join_members")
    nodes = members.groupBy("node").agg(F.min("doc_id").alias("first_doc"), F.max("n_shingles").alias("n_shingles"))

    # Copies add nothing, so the first document of each set stands for all.
    known = spark.sparkContext.broadcast(repeats.membership_filter(
        nodes.where("n_shingles > 0").select(F.col("first_doc").cast("long")), ID_FILTER_BITS))

    def firsts(ids: pa.Array, texts: pa.Array) -> pa.Array:
        return texts.filter(pa.array(repeats.contained(known.value, repeats.key_hashes(ids))))

    # Chosen inside each function: a filter of its own would run a second Python worker in every task.
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    counts = repeats.hash_counts(texts, lambda part: arrays.shingle_hashes(
        *arrays.word_hashes(*arrays.text_bytes(part), lower=True), size)[0], FREQUENCY_CELLS, firsts)
    # Half-steps of the logarithm, above what chance puts into a cell; counts have 16 bits.
    steps = 2 * np.log2(np.maximum(np.arange(1 << 16) / max(counts.mean(dtype=float), 1), 1))
    # Classes stay below 32, so that tokens keep their order as signed integers.
    classes = spark.sparkContext.broadcast(np.minimum(steps, 31).astype(np.uint8)[counts])
    del counts
    repeated = spark.sparkContext.broadcast(repeats.repeated_filter(texts, lambda part: (
        _prefix(s, classes.value, min_percent) for s in arrays.shingle_sets(part, size)), filter_bits, firsts))

    row_type = pa.struct([("node", pa.int64()), ("size", pa.int32()), ("token", pa.list_(pa.int64())), ("left", pa.list_(pa.int32()))])

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in arrays.slices(firsts(*batch.columns))):
            found = []
            for shingles in arrays.shingle_sets(part, size):
                tokens = _prefix(shingles, classes.value, min_percent)
                places = np.flatnonzero(repeats.contained(repeated.value, tokens))
                found.append({"node": _set_id(shingles), "size": len(shingles), "token": tokens[places].view(np.int64),
                              "left": (len(shingles) - places).astype(np.int32)})
            yield pa.RecordBatch.from_struct_array(pa.array(found, row_type))

    postings = staged(texts.mapInArrow(prefixes, "node long, size int, token array<long>, left array<int>")
                      .select("node", "size", F.explode(F.arrays_zip("token", "left")).alias("at"))
                      .select("node", "size", "at.token", "at.left"), "join_postings")
    shared = staged(postings.join(_first_of_each_group(postings, min_percent), "token").distinct(), "join_shared")

    first = staged(_distinct_pairs(shared.where("node != leader").select(
        F.col("node").alias("a"), F.col("leader").alias("b"))), "join_first")
    links = _verified(first, docs, nodes, size, min_percent, classes)
    groups = connected_components(links)

    grouped = shared.join(groups, "node", "left").select(
        "token", "node", "size", "left", F.coalesce("component", "node").alias("label"))
    largest = (grouped.groupBy("token", "label").count().groupBy("token")
               .agg(F.max_by("label", F.struct("count", "label")).alias("largest"), F.count("*").alias("n_labels"))
               .where("n_labels > 1").drop("n_labels"))
    split = staged(grouped.join(largest, "token"), "join_split")
    second = staged(_distinct_pairs(_across_groups(split, min_percent))
                    .join(first, ["a", "b"], "left_anti"), "join_second")
    groups = connected_components(links.unionByName(_verified(second, docs, nodes, size, min_percent, classes)))

    classes_of = nodes.join(groups, "node", "left").select(
        "node", "first_doc", F.coalesce("component", "node").alias("component"))
    smallest = classes_of.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return (members.join(classes_of.join(smallest, "component").select("node", "component_id"), "node")
            .select("doc_id", "n_shingles", "component_id"))


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep one document of each class: that with the smallest ``doc_id``.

    Takes the options of ``near_duplicates``.  Rows with the same id and text count as one document.
    """
    kept = (near_duplicates(docs, **options).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("_kept_id")).distinct())
    copy = F.row_number().over(Window.partitionBy("doc_id", "_text").orderBy("_text"))
    return (docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi").withColumn("_text", F.xxhash64("text"))
            .withColumn("_copy", copy).where("_copy = 1").select(*docs.columns))
