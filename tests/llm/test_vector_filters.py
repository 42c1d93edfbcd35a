"""Filters of vectors, and vectors of several lengths."""

from __future__ import annotations

import numpy as np

from payledger.llm import vector_links


def test_close_vectors_share_a_filter_wherever_they_lie():
    choose = np.random.default_rng(5)

    def unit(x: np.ndarray) -> np.ndarray:
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    one = unit(choose.standard_normal((3000, 64)))
    aside = choose.standard_normal(one.shape)
    aside = unit(aside - (aside * one).sum(axis=1, keepdims=True) * one)
    passed, others = (vector_links._passed_filters(x) for x in (one, 0.935 * one + np.sqrt(1 - 0.935 ** 2) * aside))
    assert min(map(len, passed)) >= vector_links.MIN_FILTERS
    assert sum(not np.intersect1d(a, b).size for a, b in zip(passed, others, strict=True)) <= 1


def test_lengths_under_one_label_do_not_link(spark):
    choose = np.random.default_rng(7)
    vectors = {size: choose.standard_normal(size).tolist() for size in (32, 48)}
    rows = [(k, [*vectors[size][:-1], k / 1000], 0) for k, size in enumerate([32, 48] * 10)]
    rows += [(100 + k, choose.standard_normal(32 + k % 2 * 16).tolist(), 0) for k in range(200)]
    found = vector_links.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.where("vec_id < 100").collect()} == {k: (9, k % 2) for k in range(20)}
