"""Settings, sheets, history, corrections and report ids over several monthly runs; all rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import builders as B
from payledger.functions import vocabulary as V
from payledger.jobs import core, ledger
from payledger.jobs.inputs import Inputs
from payledger.operators import batches
from payledger.operators import orders as O
from payledger.plans import reconcile as R
from payledger.sources.ledger_store import LedgerStore
from payledger.sources.verdict_history import VerdictHistory
from payledger.sources.versioned_table import VersionedTable

APRIL, MAY, JUNE = (dt.date(2025, m, 1) for m in (4, 5, 6))


def line(order_id, price, bank, bank_date, seq, month, campaign=21870441, points=None):
    return B.line(order_id, "DELIVERED", 1, price, points, bank, bank_date, seq, campaign=campaign, order_date=dt.datetime(2025, month, 5),
                  month=f"2025-{month:02d}")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two batches settle April: run May finds the first, run June the second. Order 4 is of another shop."""
    erp = [B.erp_row("A", "05.04.2025 10:00:00", 1, "100.00", B.CLERK, "2025-04", 0),
           B.erp_row("B", "05.05.2025 10:00:00", 2, "50.00", B.CLERK, "2025-05", 1),
           B.erp_row("C", "05.06.2025 10:00:00", 3, "70.00", B.CLERK, "2025-06", 2),
           B.erp_row("D", None, 4, "10.00", B.CLERK, "2025-06", 3)]
    lines = [line(1, "100.00", 100, "10.05.2025", 1, 4), line(2, "50.00", 100, "10.05.2025", 2, 5, points="5.00"),
             line(3, "70.00", 101, "25.05.2025", 3, 6), line(4, "10.00", 101, "25.05.2025", 4, 6, campaign=7)]
    money = [B.settled(100, B.ACCRUALS, 1, "buyer_payment", "100.00"), B.settled(100, B.ACCRUALS, 2, "buyer_payment", "45.00"),
             B.settled(101, B.ACCRUALS, 3, "buyer_payment", "70.00")]
    tables = B.golden_tables() | {"erp_exports": (B.ERP, erp), "offer_transactions": (B.LINES, lines),
                                  "settlement_transactions": (B.SETTLED, money)}
    return B.write(spark, str(tmp_path_factory.mktemp("cycle")), tables)


def totals(docs):
    return {r.doc_no: int(r.total_settled) for r in docs.collect()}


def test_one_batch_or_all_batches_of_a_period(spark, folder):
    # June replaces April's money by batch 101's; with all batches, batch 100 of the earlier runs stays.
    assert totals(ledger.replay_monthly_runs(spark, folder)) == {"A": 0, "B": 5, "C": 70, "D": 0}
    assert totals(ledger.replay_monthly_runs_sum_policy(spark, folder)) == {"A": 100, "B": 50, "C": 70, "D": 0}


def test_a_run_writes_only_what_it_changes(spark, folder, scratch):
    store, inp = LedgerStore(spark, scratch), Inputs(spark, folder)
    last = ledger.run_months(store, inp, [APRIL, MAY, JUNE])
    runs = {c.label: c.run for c in store.commits()}
    # May books its points and April's money, June its own points and April's money again.
    owners = {period: run for period, run in last.parts.items()}
    assert owners == {(APRIL, "points"): runs["2025-04-01"], (MAY, "points"): runs["2025-05-01"], (JUNE, "points"): runs["2025-06-01"],
                      (APRIL, "accrual"): runs["2025-06-01"], (APRIL, "return"): runs["2025-06-01"]}
    changed = {label: {r.doc_no for r in store.updates([run]).where("changed").collect()} for label, run in runs.items()}
    assert changed == {"2025-04-01": {"A"}, "2025-05-01": {"B"}, "2025-06-01": {"A", "B", "C", "D"}}
    sums = last.entries.groupBy("doc_no").agg(F.sum("amount").alias("total"))
    assert {r.doc_no: int(r.total) for r in sums.collect()} == {"B": 5, "C": 70}


def test_all_documents_are_written_now_and_then(spark, folder, scratch, monkeypatch):
    monkeypatch.setattr(R, "MAX_DOCUMENT_RUNS", 2)
    last = ledger.run_months(LedgerStore(spark, scratch), Inputs(spark, folder), [APRIL, MAY, JUNE])
    assert len(last.commit.document_runs) == 1 and totals(last.docs) == {"A": 0, "B": 5, "C": 70, "D": 0}


def test_months_together_equal_one_after_the_other(spark, folder, scratch, monkeypatch):
    inp, months = Inputs(spark, folder), [APRIL, MAY, JUNE]
    stepwise = LedgerStore(spark, f"{scratch}/stepwise")
    for month in months:
        ledger.monthly_run(stepwise, inp, month, inp.erp_docs_of_months(month, month))
    ranked, first_rows = [], R.first_rows
    monkeypatch.setattr(R, "first_rows", lambda rows: ranked.append(rows) or first_rows(rows))
    together = LedgerStore(spark, f"{scratch}/together")
    ledger.run_months(together, inp, months)
    # The stored documents aren't gone through again for every month.
    assert len(ranked) == 1
    for month in (MAY, JUNE, dt.date(2025, 7, 1)):
        one, other = (store.before_month(month) for store in (stepwise, together))
        assert sorted(map(str, one.docs.collect())) == sorted(map(str, other.docs.collect()))
        assert sorted(map(str, one.entries.collect())) == sorted(map(str, other.entries.collect()))


def test_the_stored_run_and_the_next_go_through_the_documents_once(spark, folder, scratch, monkeypatch):
    inp, settings = Inputs(spark, folder), ledger.COMPARED_SETTINGS["all_batches"]
    stepwise = LedgerStore(spark, f"{scratch}/stepwise")
    ledger.monthly_run(stepwise, inp, MAY, inp.erp_docs_of_months(last=MAY), settings=settings)
    one = ledger.monthly_run(stepwise, inp, JUNE, inp.erp_docs_of_months(JUNE, JUNE), settings=settings)
    ranked, first_rows = [], R.first_rows
    monkeypatch.setattr(R, "first_rows", lambda rows: ranked.append(rows) or first_rows(rows))
    other = ledger.incremental_ledger(spark, folder, f"{scratch}/together", settings)
    assert len(ranked) == 1
    assert sorted(map(str, one.docs.collect())) == sorted(map(str, other.docs.collect()))
    assert sorted(map(str, one.entries.collect())) == sorted(map(str, other.entries.collect()))


def test_documents_meet_their_orders_without_moving_them_twice(spark, folder, scratch, monkeypatch):
    plans, write_runs = [], LedgerStore.write_runs
    monkeypatch.setattr(LedgerStore, "write_runs", lambda store, updates, runs: (
        plans.append(updates._jdf.queryExecution().executedPlan().toString()), write_runs(store, updates, runs)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ledger.run_months(LedgerStore(spark, scratch), Inputs(spark, folder), [APRIL, MAY, JUNE])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moves = [line for line in plans[0].splitlines() if "Exchange hashpartitioning" in line]
    # What runs fetched, their money, managers' documents, and the documents themselves.
    assert moves and not any("_jn" in line for line in moves) and sum("hashpartitioning(_jk" in line for line in moves) == 1


def test_history_of_verdicts(spark, folder, scratch):
    found = ledger.ledger_verdict_history(spark, folder, out_dir=scratch)
    rows = sorted((r.doc_no, r.run_month.month, int(r.total_settled), r.verdict, r.next_change and r.next_change.month) for r in found.collect())
    less, ok = V.VERDICT_UNDERPAID, V.VERDICT_OK
    assert rows == [("A", 4, 100, ok, 6), ("A", 6, 0, less, None), ("B", 5, 50, ok, 6), ("B", 6, 5, less, None), ("C", 6, 70, ok, None),
                    ("D", 6, 0, V.VERDICT_UNKNOWN, None)]
    store, history = LedgerStore(spark, f"{scratch}/ledger"), VerdictHistory(spark, f"{scratch}/history")
    before = sorted(map(str, found.collect()))
    history.record(JUNE, store.rejudged(store.latest()))
    assert sorted(map(str, history.table().collect())) == before
    assert VerdictHistory(spark, f"{scratch}/nothing").table().count() == 0


def test_redoing_a_corrected_month(spark, folder, scratch):
    store, inp = LedgerStore(spark, f"{scratch}/redone"), Inputs(spark, folder)
    ledger.run_months(store, inp, [APRIL, MAY, JUNE])
    corrected = inp.erp_docs_of_months(MAY, MAY).withColumn("erp_amount", F.lit(51).cast("decimal(18,2)"))
    whole = ledger.run_months(LedgerStore(spark, f"{scratch}/whole"), inp, [APRIL, MAY, JUNE], replaced={MAY: corrected})
    expected = sorted(map(str, whole.docs.select(*R.DOC_COLUMNS).collect()))
    for _ in range(2):
        ledger.redo_from(store, inp, MAY, corrected)
        assert sorted(map(str, store.latest().docs.select(*R.DOC_COLUMNS).collect())) == expected
    removed = ledger.redo_from(store, inp, MAY, corrected.limit(0))
    assert set(totals(removed.docs)) == {"A", "C", "D"}


def test_inputs_prepared_once_serve_the_first_runs_and_the_corrected_ones(spark, folder, scratch, monkeypatch):
    store, inp = LedgerStore(spark, f"{scratch}/redone"), Inputs(spark, folder)
    corrected = inp.erp_docs_of_months(MAY, MAY).withColumn("erp_amount", F.lit(51).cast("decimal(18,2)"))
    whole = ledger.run_months(LedgerStore(spark, f"{scratch}/whole"), inp, [APRIL, MAY, JUNE], replaced={MAY: corrected})
    prepared = ledger.prepare_months(store.root, inp, [APRIL, MAY, JUNE])
    monkeypatch.setattr(ledger, "prepare_months", None)
    ledger.run_months(store, inp, [APRIL, MAY], prepared=prepared)
    redone = ledger.redo_from(store, inp, MAY, corrected, prepared=prepared)
    assert sorted(map(str, redone.docs.collect())) == sorted(map(str, whole.docs.collect()))


def test_lines_are_copied_to_their_windows_once(spark, folder):
    rollups = O.window_rollups(Inputs(spark, folder).lines_raw(), [APRIL, MAY, JUNE])
    assert rollups._jdf.queryExecution().executedPlan().toString().count("Generate explode") == 1
    assert {r.order_status for r in rollups.collect()} == {"DELIVERED"}


def test_settings_change_what_a_run_fetches_and_books(spark, folder):
    found = {(r.setting, r.verdict): (r.n_docs, int(r.marketplace_total), int(r.settled_total)) for r in ledger.run_setting_effects(spark, folder).collect()}
    less, ok, none = V.VERDICT_UNDERPAID, V.VERDICT_OK, V.VERDICT_UNKNOWN
    usual = {less: (2, 150, 5), ok: (1, 70, 70), none: (1, 0, 0)}
    expected = {("default", v): n for v, n in usual.items()} | {("year_window", v): n for v, n in usual.items()}
    expected |= {("all_shops", less): (3, 160, 5), ("all_shops", ok): (1, 70, 70)}
    expected |= {("all_batches", ok): (3, 220, 220), ("all_batches", none): (1, 0, 0)}
    assert found == expected


COMMENT = ' said "paid, \\ twice";\r\nsee 1C\n\n# \\" '


def test_report_ids_fill_gaps_only(spark, scratch):
    known = spark.createDataFrame([(1, "a", None), (2, None, None), (3, None, None)], B.MANIFEST)
    rounds = [[(1, None), (2, None)], [(1, "b"), (2, "c"), (2, "d"), (4, "e")]]
    for order in ([0, 1], [1, 0], [1, 1, 0, 1]):
        manifest = VersionedTable(spark, f"{scratch}/{len(order)}{order[0]}")
        manifest.replace(known)
        for k in order:
            core.record_report_ids(manifest, spark.createDataFrame(rounds[k], "bank_order_id bigint, report_id string"))
        stored = manifest.read()
        assert {r.bank_order_id: r.report_id for r in stored.collect()} == {1: "a", 2: "c", 3: None, 4: "e"}
    assert batches.record_answers(known.limit(0), known.limit(0)).count() == 0
