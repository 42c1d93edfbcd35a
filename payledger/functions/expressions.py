"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation; none runs Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from payledger.functions import vocabulary as V

MONEY = "decimal(18,2)"

DAY_FIRST_TS = "d.M.yyyy H:m:s"
DAY_FIRST_DATE = "d.M.yyyy"
REQUEST_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: Column | str) -> Column:
    """Cast to the ledger's money type, decimal(18,2)."""
    return _col(c).cast(MONEY)


def _strict(raw: Column, parsed: Column, what: str) -> Column:
    # Null text stays null; any other text that does not parse stops the job.
    return F.when(raw.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unparseable {what}: "), raw))
                  ).otherwise(parsed)


def parse_day_first_ts(c: Column | str) -> Column:
    """Day-first document time such as ``3.4.2025 9:05:00``; bad text fails."""
    raw = _col(c)
    return _strict(raw, F.to_timestamp_ntz(raw, F.lit(DAY_FIRST_TS)), "document time")


def parse_day_first_date(c: Column | str) -> Column:
    """Day-first date such as ``10.05.2025``; bad text fails."""
    raw = _col(c)
    return _strict(raw, F.to_date(raw, DAY_FIRST_DATE), "date")


def report_month_of(ts: Column | str) -> Column:
    """Month number (1-12) of a document time; null stays null."""
    return F.month(_col(ts)).cast("int")


def round_half_even(amount: Column | str) -> Column:
    """Whole roubles, ties to even (2.50 -> 2, 3.50 -> 4), as decimal(18,2)."""
    return F.bround(_col(amount), 0).cast(MONEY)


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(_col(c).cast("date"), "month")


def settlement_period(bank_date: Column | str) -> Column:
    """A payout batch settles the month before its bank date."""
    return F.trunc(F.add_months(_col(bank_date), -1), "month")


def points_period(points_month: int, as_of: dt.date) -> Column:
    """Period that loyalty points are booked to: the run's year, the chosen month."""
    return F.make_date(F.lit(as_of.year), F.lit(points_month), F.lit(1))


def line_amount(qty: Column | str, price: Column | str) -> Column:
    """Quantity times unit price; null when either factor is null."""
    return _col(qty).cast("decimal(10,0)") * _col(price)


def kind_from_member(member: Column | str) -> Column:
    """Ledger kind of a netting report member file; null for an unknown member."""
    m = _col(member)
    return (F.when(m == V.ACCRUALS_MEMBER, F.lit(V.KIND_ACCRUAL))
            .when(m == V.RETURNS_MEMBER, F.lit(V.KIND_RETURN)))


def is_plain_number(text: Column | str) -> Column:
    """True when the whole text is an optional minus, digits, optional point and digits."""
    t = _col(text)
    return F.coalesce(t.rlike(PLAIN_NUMBER), F.lit(False))


def coerce_amount(text: Column | str) -> Column:
    """A report cell read as money; junk, empty and null become 0."""
    t = _col(text)
    return F.when(is_plain_number(t), t.cast(MONEY)).otherwise(F.lit(0).cast(MONEY))


def verdict(total: Column | str, billed: Column | str) -> Column:
    """Compare what was settled with what was billed, exactly."""
    t, b = _col(total), _col(billed)
    return (F.when(b.isNull() | t.isNull(), F.lit(V.VERDICT_UNKNOWN))
            .when(t == b, F.lit(V.VERDICT_OK))
            .when(t > b, F.lit(V.VERDICT_OVERPAID))
            .otherwise(F.lit(V.VERDICT_UNDERPAID)))


def period_label(period: Column | str, kind: Column | str) -> Column:
    """Report header of a ledger period and kind, e.g. ``2025 Апрель Начисления``."""
    p, k = _col(period), _col(kind)
    months = F.array(*[F.lit(m) for m in V.MONTH_NAMES])
    kind_word = (F.when(k == V.KIND_ACCRUAL, F.lit(V.KIND_HEADER[V.KIND_ACCRUAL]))
                 .when(k == V.KIND_RETURN, F.lit(V.KIND_HEADER[V.KIND_RETURN]))
                 .when(k == V.KIND_POINTS, F.lit(V.KIND_HEADER[V.KIND_POINTS])))
    return F.concat_ws(" ", F.year(p).cast("string"),
                       F.element_at(months, F.month(p)), kind_word)


def batch_request_id(bank_order_id: Column | str) -> Column:
    """Payout batch id as integer text, the key of a netting report request."""
    return _col(bank_order_id).cast("bigint").cast("string")


def batch_request_date(bank_date: Column | str) -> Column:
    """Bank date at midnight in ISO form with a literal Z."""
    return F.date_format(_col(bank_date).cast("timestamp_ntz"), REQUEST_DATE_FORMAT)
