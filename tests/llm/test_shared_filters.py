"""Filters over a whole corpus and the removal of shared lines, on texts made up for the tests."""

import numpy as np
import pyarrow as pa

from payledger.llm import line_dedup, repeats


def test_filters_of_many_tasks_are_merged(spark):
    keys = spark.range(0, 2000, numPartitions=20)
    found = repeats.membership_filter(keys, 1 << 20)
    assert repeats.contained(found, repeats.key_hashes(pa.array(range(2000)))).all()
    assert np.count_nonzero(repeats.contained(found, repeats.key_hashes(pa.array(range(5000, 7000))))) < 20


def test_a_filter_on_cleaned_texts_does_not_clean_them_twice(spark):
    docs = spark.createDataFrame([(k, f"shared\nown {k}") for k in range(12)], "doc_id long, text string")
    cleaned = line_dedup.drop_repeated_lines(docs, into="cleaned").where("cleaned.n_dropped > 0")
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert sum("ArrowEvalPython [without" in line for line in plan.splitlines()) == 1
    assert sorted(r.cleaned.text for r in cleaned.collect()) == sorted(f"own {k}" for k in range(12))
