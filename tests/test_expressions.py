import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payledger.functions import expressions as X
from payledger.functions import vocabulary as V


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr(F.col("x")).alias("y")).first().y


def test_day_first_times_allow_unpadded_fields(spark):
    assert one(spark, X.parse_day_first_ts, "3.4.2025 9:05:07", "string") == dt.datetime(2025, 4, 3, 9, 5, 7)
    assert one(spark, X.parse_day_first_ts, "03.04.2025 19:05:07", "string") == dt.datetime(2025, 4, 3, 19, 5, 7)
    assert one(spark, X.parse_day_first_ts, None, "string") is None
    assert one(spark, X.parse_day_first_date, "10.05.2025", "string") == dt.date(2025, 5, 10)


@pytest.mark.parametrize("bad", ["32.01.2024 1:00:00", "2024-01-01 10:00:00", "yesterday"])
def test_unparseable_times_fail_the_job(spark, bad):
    with pytest.raises(Exception):
        one(spark, X.parse_day_first_ts, bad, "string")


def test_whole_roubles_round_ties_to_even(spark):
    got = [one(spark, X.round_half_even, Decimal(v), "decimal(18,2)")
           for v in ["2.50", "3.50", "-2.50", "2.51", "7.49"]]
    assert got == [Decimal("2.00"), Decimal("4.00"), Decimal("-2.00"), Decimal("3.00"), Decimal("7.00")]


def test_settlement_period_is_previous_month(spark):
    assert one(spark, X.settlement_period, dt.date(2025, 1, 10), "date") == dt.date(2024, 12, 1)
    assert one(spark, X.settlement_period, dt.date(2025, 3, 31), "date") == dt.date(2025, 2, 1)


def test_period_labels(spark):
    df = spark.createDataFrame([(dt.date(2025, 4, 1), "accrual"), (dt.date(2024, 12, 1), "points")],
                               "p date, k string")
    got = [r.l for r in df.select(X.period_label("p", "k").alias("l")).collect()]
    assert got == ["2025 Апрель Начисления", "2024 Декабрь Баллы"]


def test_plain_numbers_and_junk(spark):
    rows = [("12.50",), ("-3",), ("1,5",), ("",), (None,), ("1.",), (" 4",)]
    df = spark.createDataFrame(rows, "c string")
    got = [r.a for r in df.select(X.coerce_amount("c").alias("a")).collect()]
    assert got == [Decimal("12.50"), Decimal("-3.00")] + [Decimal("0.00")] * 5


def test_request_key(spark):
    df = spark.createDataFrame([(64000001, dt.date(2025, 5, 10))], "b bigint, d date")
    r = df.select(X.batch_request_id("b").alias("i"), X.batch_request_date("d").alias("d")).first()
    assert (r.i, r.d) == ("64000001", "2025-05-10T00:00:00Z")


def test_verdicts(spark):
    rows = [(Decimal("5"), Decimal("5")), (Decimal("6"), Decimal("5")),
            (Decimal("4"), Decimal("5")), (Decimal("4"), None)]
    df = spark.createDataFrame(rows, "t decimal(18,2), b decimal(18,2)")
    got = [r.v for r in df.select(X.verdict("t", "b").alias("v")).collect()]
    assert got == [V.VERDICT_OK, V.VERDICT_OVERPAID, V.VERDICT_UNDERPAID, V.VERDICT_UNKNOWN]
