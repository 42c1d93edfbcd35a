"""Hand-worked reconciliation cases on small tables built by the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import builders as B
from payledger.functions import vocabulary as V
from payledger.jobs import core, ledger
from payledger.jobs.inputs import Inputs
from payledger.plans import reconcile as R


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return B.write(spark, str(tmp_path_factory.mktemp("golden")), B.golden_tables())


def by_doc(df):
    return {r.doc_no: r for r in df.collect()}


def test_first_run_verdicts(spark, golden, scratch):
    docs = by_doc(ledger.reconcile_first_run(spark, golden, out_dir=f"{scratch}/ledger"))
    assert set(docs) == {"D1", "M1", "D2", "D3", "D4"}
    # The stored first row wins over the re-export.
    assert docs["D1"].erp_amount == Decimal("110.00")
    # Batch 101 was discovered after 100 in the same period: only 101 is booked,
    # and order 1 is matched on order alone although its lines named batch 100.
    assert docs["D1"].total_settled == Decimal("65.00")
    assert docs["D1"].verdict == V.VERDICT_UNDERPAID
    assert docs["D1"].order_status == V.STATUS_CANCELLED
    assert docs["M1"].order_status == "DELIVERED"
    assert docs["M1"].total_settled == Decimal("65.00")
    assert docs["D2"].total_settled == Decimal("200.00") and docs["D2"].verdict == V.VERDICT_OK
    # Batch 102's first document row has no date: never booked.
    assert docs["D3"].marketplace_amount == Decimal("30.00")
    assert docs["D3"].total_settled == Decimal("0.00")
    assert docs["D4"].marketplace_amount is None and docs["D4"].verdict == V.VERDICT_UNKNOWN


def test_first_run_entries(spark, golden):
    got = {(r.doc_no, r.period, r.kind): r.amount for r in core.document_entries(spark, golden).collect()}
    april, nov = dt.date(2025, 4, 1), dt.date(2025, 11, 1)
    assert got == {
        ("D1", april, "accrual"): Decimal("60.00"), ("D1", nov, "points"): Decimal("5.00"),
        ("M1", april, "accrual"): Decimal("60.00"), ("M1", nov, "points"): Decimal("5.00"),
        ("D2", april, "accrual"): Decimal("220.00"), ("D2", april, "return"): Decimal("-20.00"),
    }


def test_period_choice_lists_ignored_batches(spark, golden):
    rows = core.period_batch_choice(spark, golden).collect()
    assert [(r.settlement_period, r.bank_order_id, r.batches_in_period, r.ignored_batches)
            for r in rows] == [(dt.date(2025, 4, 1), 101, 2, [100])]


def test_sum_policy_counts_every_batch(spark, golden, scratch):
    docs = by_doc(ledger.reconcile_sum_policy(spark, golden, out_dir=f"{scratch}/ledger"))
    assert docs["D1"].total_settled == Decimal("175.00")
    assert docs["D1"].verdict == V.VERDICT_OVERPAID


def test_rollup_takes_first_non_null_fields_independently(spark, golden):
    r = {x.order_id: x for x in core.order_rollup(spark, golden).collect()}
    assert None not in r
    assert (r[1].marketplace_amount, r[1].points, r[1].order_status, r[1].bank_order_id) == \
        (Decimal("110.00"), Decimal("5.00"), "DELIVERED", 100)
    assert r[3].bank_order_id == 102 and r[3].bank_order_date is None
    assert r[1].n_lines == 3


def test_entries_add_up_to_totals(spark, small_dir):
    inp = Inputs(spark, small_dir)
    run = core.first_run_ledger(inp)
    sums = run.entries.groupBy("doc_no").agg(F.sum("amount").alias("s"))
    joined = run.docs.join(sums, "doc_no", "left").select(
        "doc_no", "total_settled", F.coalesce("s", F.lit(0)).alias("s"))
    assert joined.where(F.col("total_settled") != F.col("s")).count() == 0
    assert run.docs.count() == run.docs.select("doc_no").distinct().count()


def test_result_does_not_depend_on_partitioning(spark, small_dir):
    inp = Inputs(spark, small_dir)

    def run(n):
        ledger_ = R.first_run(inp.erp_docs().repartition(n), inp.lines().repartition(n),
                              inp.settlements().repartition(n), inp.roles(), core.FIRST_RUN)
        return sorted(tuple(r) for r in ledger_.docs.select(*R.DOC_COLUMNS).collect())

    assert run(1) == run(7)


def test_sum_policy_equals_first_run_with_one_batch_per_period(spark, scratch):
    tables = B.golden_tables()
    schema, lines = tables["offer_transactions"]
    # Move batch 100 to May so that every period has a single batch.
    tables["offer_transactions"] = (schema, [
        row[:11] + ("10.06.2025" if row[10] == 100 else row[11],) + row[12:] for row in lines])
    folder = B.write(spark, f"{scratch}/tables", tables)
    inp = Inputs(spark, folder)
    params = [R.RunParams(11, dt.date(2025, 12, 31), policy=p) for p in (R.POLICY_LAST, R.POLICY_SUM)]
    a, b = [R.first_run(inp.erp_docs(), inp.lines(), inp.settlements(), inp.roles(), p) for p in params]
    assert sorted(map(tuple, a.docs.select(*R.DOC_COLUMNS).collect())) == \
        sorted(map(tuple, b.docs.select(*R.DOC_COLUMNS).collect()))
    assert by_doc(b.docs)["D1"].total_settled == Decimal("175.00")


def test_payment_trace_adds_up_to_booked_entries(spark, small_dir):
    from payledger.jobs import reports
    trace = (reports.document_payment_trace(spark, small_dir)
             .groupBy("doc_no", "period", "kind").agg(F.sum("amount").alias("amount"))
             .where(F.col("amount") != 0))
    entries = core.document_entries(spark, small_dir).where(F.col("kind") != "points")
    left = sorted((r.doc_no, r.period, r.kind, r.amount) for r in trace.collect())
    right = sorted((r.doc_no, r.period, r.kind, r.amount) for r in entries.collect())
    assert left == right


def test_unparseable_document_date_fails_the_run(spark, scratch):
    import pytest
    tables = B.golden_tables()
    schema, erp = tables["erp_exports"]
    # A made-up export row whose date text is not a day-first time.
    tables["erp_exports"] = (schema, erp + [B.erp_row("BAD", "2025-04-31 10:00", 2, "1.00", B.CLERK,
                                                      "2025-04", 99)])
    folder = B.write(spark, f"{scratch}/tables", tables)
    with pytest.raises(Exception):
        ledger.reconcile_first_run(spark, folder, out_dir=f"{scratch}/ledger")
    from payledger.sources.ledger_store import LedgerStore
    assert LedgerStore(spark, f"{scratch}/ledger").latest() is None


def test_reports_read_the_committed_ledger_the_same_way(spark, small_dir, scratch):
    from payledger.jobs import reports
    ledger.reconcile_first_run(spark, small_dir, out_dir=f"{scratch}/ledger")
    for job in (reports.verdict_counts_by_month, reports.superseded_documents, reports.period_pivot,
                reports.top_underpaid_orders):
        fresh = sorted(map(tuple, job(spark, small_dir).collect()))
        stored = sorted(map(tuple, job(spark, small_dir, ledger_dir=f"{scratch}/ledger").collect()))
        assert fresh == stored


def test_manifest_extension_keeps_known_ids_and_adds_pending_batches(spark, scratch):
    tables = B.golden_tables()
    schema, _ = tables["report_manifest"]
    # Only batch 100 was ever requested.
    tables["report_manifest"] = (schema, [(100, "r-100", dt.datetime(2025, 6, 1))])
    folder = B.write(spark, f"{scratch}/tables", tables)
    resolved = {r.bank_order_id: (r.report_id, r.pending, r.request_id, r.request_date)
                for r in core.resolve_batch_reports(spark, folder, out_dir=f"{scratch}/out").collect()}
    assert resolved == {100: ("r-100", False, "100", "2025-05-10T00:00:00Z"),
                        101: (None, True, "101", "2025-05-25T00:00:00Z")}
    manifest = {r.bank_order_id: r.report_id for r in spark.read.parquet(f"{scratch}/out/manifest").collect()}
    assert manifest == {100: "r-100", 101: None}


def test_published_sheet_is_csv_with_headers_in_order(spark, small_dir, scratch):
    out = f"{scratch}/report"
    sheet = ledger.publish_ledger_report(spark, small_dir, out_dir=out)
    back = spark.read.option("header", True).csv(f"{out}/sheet")
    assert back.columns == sheet.columns
    assert back.columns[:7] == V.BASE_HEADERS and back.columns[-3:] == V.SUMMARY_HEADERS
    assert back.count() == sheet.count()
