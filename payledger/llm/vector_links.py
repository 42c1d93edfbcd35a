"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector passes it if it lies in the cap around it.  Directions are products
of two small random codes, one for each half of the (rotated) vector, so a vector's scores along all
of them are sums from two short lists.  Every vector passes a least number of filters.  Close vectors pass common filters; those that share
one are compared exactly.  Pairs are never written: each task sends back link counts and, for every
vector, the smallest one it is tied to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.llm.components import connected_components
from payledger.llm.staging import staged

MIN_COSINE = 0.93
#: Codes per half; there are CODES ** 2 filters.  More make smaller groups on larger tables.
CODES = 64
#: Half-width of a cap: least score of a vector along a direction, in standard deviations of random ones.
CAP = 2.2
#: A vector that passes fewer filters gets a wider cap.  By trials on random vectors of 64 components: with 32, no pair
#: at cosine 0.935 and no link within groups was lost; with 16, 1 pair in 3,000 was.
MIN_FILTERS = 32
#: Larger groups are compared in pairs of blocks of about this many vectors.
BLOCK_ROWS = 2048


@lru_cache(maxsize=8)
def _codes(dims: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The rotation and both codes for vectors of some length; the same in every task."""
    random = np.random.default_rng(dims)
    rotation = np.linalg.qr(random.standard_normal((dims, dims)))[0]
    halves = [random.standard_normal((CODES, len(half))) for half in np.array_split(np.arange(dims), 2)]
    return rotation, [h / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-300) / np.sqrt(2) for h in halves]


def _passed_filters(vectors: np.ndarray) -> list[np.ndarray]:
    """For each unit vector, the sorted numbers of all filters it passes."""
    rotation, codes = _codes(vectors.shape[1])
    first, second = (part @ code.T for part, code in zip(np.array_split(vectors @ rotation, 2, axis=1), codes, strict=True))
    scores = (first[:, :, None] + second[:, None, :]).reshape(len(vectors), CODES ** 2)
    least = np.full((len(vectors), 1), CAP / np.sqrt(vectors.shape[1]))
    few = np.count_nonzero(scores >= least, axis=1) < MIN_FILTERS
    least[few] = np.partition(scores[few], -MIN_FILTERS, axis=1)[:, -MIN_FILTERS, None]
    row, passed = np.nonzero(scores >= least)
    return np.split(passed.astype(np.int32), np.searchsorted(row, np.arange(1, len(vectors))))


def _filters(vectors: pa.Array) -> pa.Array:
    found: list[np.ndarray] = []
    for vector in range(0, len(vectors), 512):
        part = vectors.slice(vector, 512)
        sizes = part.value_lengths().to_numpy()
        flat, rows = part.flatten().to_numpy().astype(np.float64), [np.zeros(0, np.int32)] * len(part)
        starts = np.cumsum(sizes) - sizes
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            same = flat[starts[at][:, None] + np.arange(size)]
            for k, filters in zip(at, _passed_filters(same / np.linalg.norm(same, axis=1, keepdims=True)), strict=True):
                rows[k] = filters
        found += rows
    return pa.array(found, pa.list_(pa.int32()))


def _smallest_tied(linked: np.ndarray) -> np.ndarray:
    """The smallest row that each row is tied to through links."""
    label = np.arange(len(linked))
    while True:
        step = np.where(linked, label[None, :], len(linked)).min(axis=1)
        step = np.minimum(step, label)
        step = np.minimum(step, step[step])
        if np.array_equal(step, label):
            return label
        label = step


def _compare(group: pa.Table, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids in a group, how many vectors each links with that no earlier common filter counted, and whom each is tied to."""
    ids, number = group["node"].to_numpy(), group["filter"][0].as_py()
    vectors = np.stack(group["vector"].to_numpy()).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = vectors @ vectors.T >= min_cosine
    np.fill_diagonal(linked, False)
    if group["low"][0].as_py() != group["high"][0].as_py():
        block = group["block"].to_numpy()
        linked &= block[:, None] != block[None, :]
    tied = ids[_smallest_tied(linked)]
    if linked.any():
        filters = group["filters"].combine_chunks()
        flat = filters.flatten().to_numpy()
        owner = np.repeat(np.arange(len(ids)), filters.value_lengths().to_numpy())
        earlier, column = np.unique(flat[flat < number], return_inverse=True)
        if len(earlier):
            passes = np.zeros((len(ids), len(earlier)), np.float32)
            passes[owner[flat < number], column] = 1
            linked &= passes @ passes.T == 0
    return ids, linked @ group["n_copies"].to_numpy(), tied


def near_duplicate_vectors(table: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links between vectors of equal, non-null ``label`` whose cosine is at least ``min_cosine``.

    ``table`` holds ``vec_id``, ``embedding`` and ``label``.  Returns one row per row of it: ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest id reachable) and ``kept``
    (the smallest one itself).  Every link returned is exact; a few close pairs may share no filter
    (see ``MIN_FILTERS``).  Vectors that are null, empty or zero, or hold null or non-finite
    components, have no links.  Vectors of different lengths don't link.
    """
    size = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    usable = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (size > 0) & (size < float("inf")), F.lit(False))
    usable = usable & ~F.exists("embedding", lambda x: F.coalesce(F.isnan(x), F.lit(True)))
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    copies = (rows.where("usable").groupBy("label", F.col("embedding").alias("vector"))
              .agg(F.min("vec_id").alias("node"), F.count("*").alias("n_copies")))
    nodes = staged(copies.withColumn("length", F.size("vector")).withColumn("filters", F.arrow_udf(_filters, "array<int>")("vector")), "vector_nodes")

    passed = nodes.select("*", F.explode("filters").alias("filter"))
    key = ["label", "length", "filter"]
    large = (nodes.select("label", "length", F.explode("filters").alias("filter")).groupBy(*key).count().where(F.col("count") > BLOCK_ROWS)
             .select(*key, F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("n_blocks")))
    blocks = F.coalesce("n_blocks", F.lit(1))
    blocked = (passed.join(large, key, "left").withColumn("n_blocks", blocks)
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int"))
               .select("*", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"))
               .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    group = [*key, "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in (*batches, None):
            rows = pa.Table.from_batches([batch]) if batch is not None else None
            held = pa.concat_tables([t for t in (held, rows) if t is not None]) if held is not None or rows is not None else None
            if held is None or not len(held):
                continue
            changes = np.zeros(len(held) - 1, bool)
            for name in group:
                values = held[name].to_numpy()
                changes |= values[1:] != values[:-1]
            bounds = [0, *(np.flatnonzero(changes) + 1), len(held)]
            whole = len(bounds) - 1 if batch is None else len(bounds) - 2
            found = [_compare(held.slice(a, b - a), min_cosine) for a, b in zip(bounds[:whole], bounds[1:], strict=False) if b - a > 1]
            held = held.slice(bounds[whole])
            if found:
                ids, links, tied = (np.concatenate(c) for c in zip(*found, strict=True))
                some = (links > 0) | (ids != tied)
                yield pa.RecordBatch.from_arrays([pa.array(c[some]) for c in (ids, links.astype(np.int64), tied)], names=["node", "n_links", "tied"])

    found = staged(blocked.select(*group, "block", "node", "n_copies", "vector", "filters").repartition(*group).sortWithinPartitions(*group)
                   .mapInArrow(compare, "node long, n_links long, tied long")
                   .groupBy("node", "tied").agg(F.sum("n_links").alias("n_links")), "vector_links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("tied").alias("b")))
    links = found.groupBy("node").agg(F.sum("n_links").alias("n_others"))
    classes = (nodes.join(links, "node", "left").join(groups, "node", "left")
               .select("label", "vector", (F.coalesce("n_others", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    same = (rows["label"] == classes["label"]) & (rows["embedding"] == classes["vector"]) & rows["usable"]
    return (rows.join(classes, same, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
