"""Streams over a small landing folder written by the test, stopped and resumed."""

import datetime as dt
from decimal import Decimal

import builders as B
from payledger.streaming import orders as SO
from payledger.streaming import settlements as SS


def ts(month, day=5):
    return dt.datetime(2025, month, day, 12, 0)


# Rows as (landing month, netting row); the copy of the first row lands two months later.
ARRIVALS = [
    (1, B.settled(7, B.ACCRUALS, 1, "buyer_payment", "100.00", ts(1), ts(1, 3))),
    (1, B.settled(7, B.ACCRUALS, 2, "buyer_payment", "50.00", ts(1), ts(1, 20))),
    (1, B.settled(7, B.RETURNS, None, "compensation", "9.00", ts(1), ts(1, 4))),
    (2, B.settled(8, B.RETURNS, 1, "refund", "-30.00", ts(2), ts(2, 2))),
    (2, B.settled(8, B.RETURNS, 1, "refund", None, ts(2), ts(2, 3))),
    (3, B.settled(7, B.ACCRUALS, 1, "buyer_payment", "100.00", ts(1), ts(1, 3))),
]


def land(spark, landing, months):
    for m in months:
        batch = [row for month, row in ARRIVALS if month == m]
        spark.createDataFrame(batch, B.SETTLED).coalesce(1).write.mode("append").parquet(landing)


def test_order_totals_resume_without_recounting(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, [1])
    SS.order_settled_totals(spark, landing, f"{scratch}/t", f"{scratch}/cp")
    land(spark, landing, [2, 3])
    table = SS.order_settled_totals(spark, landing, f"{scratch}/t", f"{scratch}/cp")
    got = {r.order_id: (r.accrued, r.returned, r.n_rows) for r in table.table().collect()}
    assert got == {1: (Decimal("200.00"), Decimal("-30.00"), 4), 2: (Decimal("50.00"), Decimal("0.00"), 1)}


def test_late_copies_are_dropped(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, [1, 2])
    SS.distinct_transactions(spark, landing, f"{scratch}/out", f"{scratch}/cp")
    land(spark, landing, [3])
    out = SS.distinct_transactions(spark, landing, f"{scratch}/out", f"{scratch}/cp")
    assert out.count() == 5


def test_batch_arrivals_count_late_rows(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, [1, 2, 3])
    table = SS.batch_arrivals(spark, landing, f"{scratch}/t", f"{scratch}/cp")
    got = {r.bank_order_id: (r.first_loaded_at, r.last_loaded_at, r.n_rows, r.late_rows)
           for r in table.table().collect()}
    assert got == {7: (ts(1, 3), ts(1, 20), 4, 1), 8: (ts(2, 2), ts(2, 3), 2, 0)}


def test_order_fields_take_the_latest_non_null_values(spark, scratch):
    landing = f"{scratch}/landing"
    reports = {
        "2025-01": [B.line(5, "DELIVERED", 1, "10.00", None, 70, "10.02.2025", 1, month="2025-01"),
                    B.line(6, "DELIVERY", 1, "20.00", None, None, None, 2, month="2025-01")],
        "2025-02": [B.line(5, None, 1, "12.00", None, None, None, 3, month="2025-02"),
                    B.line(5, "RETURNED", None, "12.00", None, 71, None, 4, month="2025-02")],
        "2025-03": [B.line(6, "DELIVERED", 2, "20.00", None, 72, "10.04.2025", 5, month="2025-03")],
    }
    for month in ["2025-01", "2025-02"]:
        spark.createDataFrame(reports[month], B.LINES).coalesce(1).write.mode("append").parquet(landing)
    SO.latest_order_fields(spark, landing, f"{scratch}/t", f"{scratch}/cp")
    spark.createDataFrame(reports["2025-03"], B.LINES).coalesce(1).write.mode("append").parquet(landing)
    table = SO.latest_order_fields(spark, landing, f"{scratch}/t", f"{scratch}/cp")
    got = {r.order_id: tuple(r)[1:] for r in SO.order_fields(table).collect()}
    assert got == {
        5: (Decimal("12.00"), "RETURNED", 71, dt.date(2025, 2, 10), dt.date(2025, 2, 1)),
        6: (Decimal("40.00"), "DELIVERED", 72, dt.date(2025, 4, 10), dt.date(2025, 3, 1)),
    }


def test_streamed_verdicts_end_where_the_first_run_does(spark, scratch):
    from pyspark.sql import functions as F

    from payledger.jobs import core, ledger
    from payledger.jobs.inputs import Inputs
    from payledger.plans import reconcile as R

    folder = B.write(spark, f"{scratch}/tables", B.golden_tables())
    inp = Inputs(spark, folder)
    plan = R.plan_run(R.empty_ledger(spark), inp.erp_docs(), inp.lines(), inp.roles(), core.FIRST_RUN)
    docs = (R.refreshed_documents(plan.rows, plan.rollup, inp.roles())
            .withColumn("booked_points", F.when(F.col("report_month") == core.FIRST_RUN.points_month,
                                                F.col("order_points"))))
    docs.write.parquet(f"{scratch}/docs")
    plan.booked.write.parquet(f"{scratch}/booked")
    money = spark.read.parquet(f"{folder}/settlement_transactions.parquet")
    landing = f"{scratch}/landing"
    for half in (money.where(F.col("bank_order_id") == 101), money.where(F.col("bank_order_id") != 101)):
        half.coalesce(1).write.mode("append").parquet(landing)
        table = SS.verdict_updates(spark, landing, spark.read.parquet(f"{scratch}/docs"),
                                   spark.read.parquet(f"{scratch}/booked"), f"{scratch}/t", f"{scratch}/cp")
    streamed = {r.doc_no: (r.total_settled, r.verdict, r.order_status) for r in table.table().collect()}
    batch = {r.doc_no: (r.total_settled, r.verdict, r.order_status)
             for r in ledger.reconcile_first_run(spark, folder, out_dir=f"{scratch}/ledger").collect()}
    assert streamed == batch


def test_batch_arrivals_are_exact_when_rows_land_out_of_order(spark, scratch):
    landing = f"{scratch}/landing"
    # Made-up rows of one batch: a later file first, then rows that move its first arrival back.
    later = [B.settled(9, B.ACCRUALS, 1, "buyer_payment", "1.00", ts(3), ts(3, 10)),
             B.settled(9, B.ACCRUALS, 2, "buyer_payment", "1.00", ts(3), ts(3, 12))]
    earlier = [B.settled(9, B.ACCRUALS, 3, "buyer_payment", "1.00", ts(3), ts(3, 1)),
               B.settled(9, B.ACCRUALS, 4, "buyer_payment", "1.00", ts(3), ts(3, 2))]
    for rows in (later, earlier):
        spark.createDataFrame(rows, B.SETTLED).coalesce(1).write.mode("append").parquet(landing)
        table = SS.batch_arrivals(spark, landing, f"{scratch}/t", f"{scratch}/cp")
    got = [tuple(r) for r in table.table().collect()]
    # First arrival 1 March: the rows of 10 and 12 March are over seven days late.
    assert got == [(9, ts(3, 1), ts(3, 12), 4, 2)]


def test_restarting_a_finished_stream_changes_nothing(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, [1, 2, 3])
    first = SS.order_settled_totals(spark, landing, f"{scratch}/t", f"{scratch}/cp").table()
    before = sorted(map(tuple, first.collect()))
    again = SS.order_settled_totals(spark, landing, f"{scratch}/t", f"{scratch}/cp").table()
    assert sorted(map(tuple, again.collect())) == before
