"""Run folders, the commit log, restarts, reruns and the insert-only merge."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import builders as B
from payledger.functions import vocabulary as V
from payledger.jobs import ledger
from payledger.jobs.inputs import Inputs
from payledger.operators.batches import discover_bank_batches
from payledger.plans import reconcile as R
from payledger.sources.document_table import DocumentTable
from payledger.sources.ledger_store import LedgerStore


def rows(df):
    return sorted(tuple(r) for r in df.select(*R.DOC_COLUMNS).collect())


def test_uncommitted_run_is_invisible(spark, small_dir, scratch):
    store = LedgerStore(spark, f"{scratch}/store")
    assert store.latest() is None
    inp = Inputs(spark, small_dir)
    first = ledger.monthly_run(store, inp, ledger.PRIOR_MONTH,
                               inp.erp_docs_of_months(last=ledger.PRIOR_MONTH))
    committed = rows(first.docs)
    # A later attempt writes tables but stops before committing.
    partial = store.updates(first.commit.document_runs).limit(3).withColumn("version", F.lit(2))
    store.write_documents(store.new_run(2), partial)
    latest = store.latest()
    assert latest.run_no == 1 and rows(latest.docs) == committed


def test_restart_and_rerun_match_one_clean_run(spark, small_dir, scratch):
    clean = rows(ledger.reconcile_incremental(spark, small_dir, out_dir=f"{scratch}/clean"))
    store = LedgerStore(spark, f"{scratch}/restarted")
    inp = Inputs(spark, small_dir)
    ledger.monthly_run(store, inp, ledger.PRIOR_MONTH, inp.erp_docs_of_months(last=ledger.PRIOR_MONTH))
    broken = inp.settlements().withColumn("amount", F.raise_error(F.lit("stop")).cast("decimal(18,2)"))
    try:
        ledger.monthly_run(store, inp, ledger.NEXT_MONTH,
                           inp.erp_docs_of_months(first=ledger.NEXT_MONTH, last=ledger.NEXT_MONTH),
                           settlements=broken)
        raise AssertionError("the run should have stopped")
    except Exception as stop:
        assert "stop" in str(stop)
    assert store.latest().run_no == 1
    assert rows(ledger.continue_ledger(spark, small_dir, store)) == clean
    assert rows(ledger.continue_ledger(spark, small_dir, store)) == clean
    entries = store.latest().entries
    assert entries.count() == entries.select("doc_no", "period", "kind").distinct().count()


def test_merge_is_insert_only_and_rerunnable(spark, scratch):
    erp = [B.erp_row("A", "01.01.2025 1:00:00", 1, "10.00", B.CLERK, "2025-01", 0),
           B.erp_row("A", "01.01.2025 1:00:00", 1, "11.00", B.CLERK, "2025-01", 1),
           B.erp_row(None, "01.01.2025 1:00:00", 2, "12.00", B.CLERK, "2025-01", 2),
           B.erp_row("A", "01.01.2025 1:00:00", 1, "99.00", B.CLERK, "2025-02", 3),
           B.erp_row("B", "02.02.2025 1:00:00", 3, "13.00", B.CLERK, "2025-02", 4)]
    raw = spark.createDataFrame(erp, B.ERP)
    table = DocumentTable(spark, f"{scratch}/docs")
    jan, feb = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    from payledger.sources.ingest import export_month
    for month in (jan, feb, feb):
        table.merge_month(raw.where(export_month() == F.lit(month)), month)
    got = {r.doc_no: (r.amount, r.versions, r.first_file) for r in table.table().collect()}
    assert {k: (str(a), v) for k, (a, v, _) in got.items()} == {"A": ("10.00", 3), "B": ("13.00", 1)}
    assert table.quarantine().count() == 1


def test_merging_a_backlog_at_once_equals_month_by_month(spark, small_dir, scratch):
    from payledger.jobs.ledger import export_months
    from payledger.sources.ingest import export_month
    inp = Inputs(spark, small_dir)
    raw = inp.erp_raw(["doc_no", "row_seq", "export_file", "doc_date", "order_id", "amount", "author"])
    months = export_months(inp)[:6]
    stepwise = DocumentTable(spark, f"{scratch}/stepwise")
    for m in months:
        stepwise.merge_month(raw.where(export_month() == F.lit(m)), m)
    at_once = DocumentTable(spark, f"{scratch}/at_once")
    at_once.merge_months(raw.withColumn("merge_month", export_month())
                         .where(F.col("merge_month").isin(months)))
    assert sorted(map(tuple, stepwise.table().collect())) == sorted(map(tuple, at_once.table().collect()))
    assert stepwise.quarantine().count() == at_once.quarantine().count()


def test_replay_of_two_months_equals_the_incremental_run(spark, small_dir, scratch):
    from payledger.sources.ingest import export_month
    folder = f"{scratch}/two_months"
    for name in ["offer_transactions", "settlement_transactions", "author_roles",
                 "report_manifest", "saved_report_cells"]:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    erp = spark.read.parquet(f"{small_dir}/erp_exports.parquet")
    (erp.where(export_month().isin(dt.date(2025, 5, 1), dt.date(2025, 6, 1)))
     .write.parquet(f"{folder}/erp_exports.parquet"))
    replayed = rows(ledger.replay_monthly_runs(spark, folder, out_dir=f"{scratch}/replay"))
    incremental = rows(ledger.reconcile_incremental(spark, folder, out_dir=f"{scratch}/incr"))
    assert replayed == incremental


def test_rerunning_a_month_changes_nothing(spark, scratch):
    # A gets its order in June only. Both batches settle May; C's is found last, so it is booked.
    erp = [B.erp_row("A", "01.05.2025 10:00:00", None, "10.00", B.CLERK, "2025-05", 0),
           B.erp_row("A", "01.05.2025 10:00:00", 1, "10.00", B.CLERK, "2025-06", 1),
           B.erp_row("C", "02.06.2025 10:00:00", 2, "20.00", B.CLERK, "2025-06", 2)]
    june = {"order_date": dt.datetime(2025, 5, 15), "month": "2025-05"}
    lines = [B.line(1, "DELIVERED", 1, "10.00", None, 100, "10.06.2025", 1, **june),
             B.line(2, "DELIVERED", 1, "20.00", None, 101, "25.06.2025", 2, **june)]
    money = [B.settled(100, B.ACCRUALS, 1, "buyer_payment", "10.00"), B.settled(101, B.ACCRUALS, 2, "buyer_payment", "20.00")]
    tables = B.golden_tables() | {"erp_exports": (B.ERP, erp), "offer_transactions": (B.LINES, lines),
                                  "settlement_transactions": (B.SETTLED, money)}
    folder = B.write(spark, f"{scratch}/rerun", tables)
    store, inp = LedgerStore(spark, f"{scratch}/rerun_store"), Inputs(spark, folder)
    ledger.monthly_run(store, inp, ledger.PRIOR_MONTH, inp.erp_docs_of_months(last=ledger.PRIOR_MONTH))
    first = rows(ledger.continue_ledger(spark, folder, store))
    documents = {r.doc_no: r for r in store.latest().docs.collect()}
    assert documents["C"].verdict == V.VERDICT_OK and documents["C"].total_settled == B.d("20.00")
    for _ in range(2):
        assert rows(ledger.continue_ledger(spark, folder, store)) == first


def test_an_export_without_a_month_stops_the_job(spark, scratch):
    erp = [B.erp_row("A", "01.05.2025 10:00:00", 1, "10.00", B.CLERK, "2025-05", 0),
           (*B.erp_row("B", "01.05.2025 10:00:00", 1, "10.00", B.CLERK, "2025-05", 1)[:6], "exports/latest.xlsx", 1)]
    folder = B.write(spark, f"{scratch}/no_month", {"erp_exports": (B.ERP, erp)})
    with pytest.raises(ValueError, match="no month"):
        ledger.merge_monthly_exports(spark, folder)


def test_batches_are_found_in_order_of_any_row_number(spark):
    documents = spark.createDataFrame([(1, 1 << 50, 5), (1, -3, 6), (0, 1 << 62, 7)], "run_no int, row_seq bigint, order_id bigint")
    rollup = spark.createDataFrame([(k, 9, dt.date(2025, k, 1)) for k in (5, 6, 7)], "order_id bigint, bank_order_id bigint, bank_order_date date")
    found = discover_bank_batches(documents, rollup).collect()
    assert [(r.bank_order_date.month, r.first_run_no, r.first_row_seq) for r in found] == [(7, 0, 1 << 62)]
