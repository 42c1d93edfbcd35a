"""Claims, gaps, balances and matching on small hand-worked tables; all rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import builders as B
from payledger.jobs import claims
from payledger.operators.nearest import nearest_earlier


def written(spark, folder, erp=(), lines=(), money=()):
    tables = B.golden_tables() | {"erp_exports": (B.ERP, list(erp)), "offer_transactions": (B.LINES, list(lines)),
                                  "settlement_transactions": (B.SETTLED, list(money))}
    return B.write(spark, folder, tables)


ERP = [B.erp_row("D2", "01.04.2025 12:00:00", 1, "100.00", B.CLERK, "2025-04", 0),
       B.erp_row("D1", "01.04.2025 12:00:00", 1, "100.00", B.CLERK, "2025-04", 1),
       B.erp_row("P", "01.04.2025 12:00:00", 2, "50.00", B.CLERK, "2025-04", 2)]
LINES = [B.line(1, "DELIVERED", 2, "50.00", "5.00", 100, "10.05.2025", 1),
         B.line(1, " returned", 1, "70.00", "7.00", 100, "10.05.2025", 2),
         B.line(1, None, 1, "8.00", None, 100, "10.05.2025", 3),
         B.line(2, "DELIVERED", 1, "50.00", None, 100, "10.05.2025", 4),
         B.line(3, "DELIVERED", 1, "90.00", None, 100, "10.05.2025", 5)]
MONEY = [B.settled(100, B.ACCRUALS, 1, "buyer_payment", "60.00"), B.settled(555, B.RETURNS, 1, "refund", "-1.00"),
         B.settled(555, B.RETURNS, 1, None, "2.00"), B.settled(100, B.RETURNS, 1, "compensation", "30.00"),
         B.settled(100, B.ACCRUALS, 2, "buyer_payment", "50.00")]


@pytest.mark.parametrize("copies", [1, 3])
def test_claims_count_every_batch_once_and_no_returned_goods(spark, scratch, copies):
    folder = written(spark, scratch, ERP * copies, LINES * copies, MONEY * copies)
    found = claims.underpayment_claims(spark, folder).collect()
    # 108 billed, 61 paid in both batches, 5 points; order 2 is paid and order 3 has no document.
    assert [tuple(r) for r in found] == [(1, ["D1", "D2"], Decimal("108.00"), Decimal("61.00"), Decimal("5.00"), Decimal("42.00"))]


def test_gaps_leave_what_claims_claim(spark, scratch):
    folder = written(spark, scratch, ERP, LINES, MONEY)
    found = {r.doc_no: r.asDict() for r in claims.explain_payment_gaps(spark, folder).collect()}
    parts = {"gap": "88.00", "ignored_batches": "0.00", "undiscovered_batches": "1.00", "returned_goods": "70.00",
             "points": "5.00", "charges": "-30.00", "unexplained": "42.00"}
    assert set(found) == {"D1", "D2"}
    assert all({k: str(v) for k, v in row.items() if k in parts} == parts for row in found.values())


@pytest.mark.parametrize("copies", [1, 2])
def test_balances_roll_forward_over_months_without_business(spark, scratch, copies):
    feb = {"order_date": dt.datetime(2025, 2, 3)}
    lines = [B.line(1, "DELIVERED", 1, "100.00", "10.00", None, None, 1, **feb),
             B.line(2, "DELIVERED", 1, "30.00", None, None, None, 2, campaign=None),
             B.line(4, "DELIVERED", 1, "30.00", None, None, None, 3, order_date=None)]
    money = [B.settled(100, B.ACCRUALS, 1, "buyer_payment", "60.00"), B.settled(100, B.ACCRUALS, 4, "buyer_payment", "5.00"),
             B.settled(101, B.ACCRUALS, 1, "buyer_payment", "30.00", ts=None)]
    folder = written(spark, scratch, ERP, lines * copies, money * copies)
    found = {(r.campaign_id, r.month.month): tuple(map(int, r[2:])) for r in claims.month_end_receivables(spark, folder).collect()}
    shop = 21870441
    assert found == {(shop, 2): (0, 100, 10, 0, 90), (shop, 3): (90, 0, 0, 0, 90), (shop, 4): (90, 0, 0, 60, 30), (shop, 5): (30, 0, 0, 30, 0),
                     (None, 2): (0, 0, 0, 0, 0), (None, 3): (0, 0, 0, 0, 0), (None, 4): (0, 30, 0, 0, 30), (None, 5): (30, 0, 0, 0, 30)}


def test_unlinked_documents_get_the_latest_fitting_order(spark, scratch):
    def at(day, hour=0):
        return {"order_date": dt.datetime(2025, 4, day, hour)}

    erp = [B.erp_row("near", "10.04.2025 12:30:00", None, "99.60", B.CLERK, "2025-04", 0),
           B.erp_row("late", "20.04.2025 00:00:00", None, "100.40", B.CLERK, "2025-04", 1),
           B.erp_row("early", "01.04.2025 00:00:00", None, "100.00", B.CLERK, "2025-04", 2),
           B.erp_row("zero", "20.04.2025 00:00:00", None, "0.00", B.CLERK, "2025-04", 3),
           B.erp_row("no date", None, None, "100.00", B.CLERK, "2025-04", 4),
           B.erp_row("no amount", "20.04.2025 00:00:00", None, None, B.CLERK, "2025-04", 5),
           B.erp_row("linked", "20.04.2025 00:00:00", 9, "100.00", B.CLERK, "2025-04", 6),
           B.erp_row("linked", "20.04.2025 00:00:00", None, "100.00", B.CLERK, "2025-05", 7)]
    lines = [B.line(5, "DELIVERED", 1, "100.00", None, None, None, 1, **at(10, 12)),
             B.line(4, "DELIVERED", 1, "100.50", None, None, None, 2, **at(10, 12)),
             B.line(6, "DELIVERED", 1, "100.00", None, None, None, 3, **at(2)),
             B.line(9, "DELIVERED", 1, "100.00", None, None, None, 4, **at(19)),
             B.line(7, "DELIVERED", 1, "0.20", None, None, None, 5, **at(19)),
             B.line(8, "DELIVERED", 1, "101.00", None, None, None, 6, **at(19))]
    found = {r.doc_no: r[3:] for r in claims.match_unlinked_documents(spark, written(spark, scratch, erp, lines)).collect()}
    assert found == {"near": (4, 0), "late": (4, 228), "early": (None, None), "zero": (None, None), "no date": (None, None),
                     "no amount": (None, None)}


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_nearest_earlier_for_any_bucket(spark, width):
    events = [(k % 3, k * k % 101, k) for k in range(60)] + [(None, 5, 1), (1, None, 1)]
    points = [(k % 4, k) for k in range(0, 110, 3)] * 2 + [(None, 5), (1, None)]
    found = nearest_earlier(spark.createDataFrame(points, "key int, at int"), spark.createDataFrame(events, "key int, at int, value int"),
                            F.floor(F.col("at") / width))
    expected = {(k, at): max(((t, -v) for key, t, v in events if key == k and t is not None and t <= at), default=None)
                for k, at in points if k is not None and at is not None}
    assert {(r.key, r.at): r.found and (r.found["at"], -r.found["value"]) for r in found.collect()} == expected
