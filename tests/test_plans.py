"""Checks on the physical plans of the reconciliation."""

import builders as B
from payledger.jobs import core
from payledger.jobs.inputs import Inputs
from payledger.operators import orders as O


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def first_run_docs(spark, folder):
    return core.first_run_ledger(Inputs(spark, folder)).docs


def test_no_python_evaluation_in_the_run(spark, small_dir):
    text = plan_text(first_run_docs(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_join_count_does_not_grow_with_batches(spark, small_dir, tmp_path):
    golden = B.write(spark, str(tmp_path / "golden"), B.golden_tables())
    small = plan_text(first_run_docs(spark, golden))
    large = plan_text(first_run_docs(spark, small_dir))
    assert small.count("Join") == large.count("Join")


def test_rollup_aggregates_by_hash_and_prunes_columns(spark, small_dir):
    text = plan_text(O.order_rollup(Inputs(spark, small_dir).lines()))
    aggregates = [line.strip() for line in text.splitlines() if "Aggregate" in line]
    by_order = [a for a in aggregates if "keys=[order_id" in a or "key=[order_id" in a]
    assert by_order and all(a.lstrip(":+- ").startswith("HashAggregate") for a in by_order)
    # Only the distinct (status hash, text) pairs are sort-aggregated.
    assert all("_status_code" in a for a in aggregates if "SortAggregate" in a)
    assert "offer_name" not in text and "partner_order_id" not in text


def test_reports_scan_the_order_lines_once(spark, small_dir):
    inp = Inputs(spark, small_dir)
    ledger = core.first_run_ledger(inp)
    assert inp.rollup() is inp.rollup()
    for table in (ledger.docs, ledger.entries):
        assert "offer_transactions" not in plan_text(table)
