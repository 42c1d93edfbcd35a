"""Order-level operators over marketplace order lines."""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.functions import expressions as X
from payledger.sources import ingest

MAIN_CAMPAIGNS = (21870441, 104552309)


def first_non_null(value: str, order: str = "line_seq"):
    """The first non-null ``value`` in ``order``; null when all are null."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def order_rollup_by(lines: DataFrame, extra_keys: Sequence[str], originals: DataFrame | None = None) -> DataFrame:
    """``order_rollup`` grouped by order and further keys.

    The status text is carried through the aggregation as a 64-bit hash, so
    every aggregation buffer is fixed-width and Spark plans a hash
    aggregation instead of sorting every partition.  The text comes back
    through the distinct (hash, text) pairs, a table the size of the status
    vocabulary; two texts sharing a hash stop the job rather than mix up.
    When ``lines`` holds copies of each line, ``originals`` are the lines that
    were copied, so that the pairs are looked up without copying them again.
    """
    keys = [*extra_keys, "order_id"]
    status = F.col("offer_status")

    def coded(rows: DataFrame) -> DataFrame:
        return (rows.where(F.col("order_id").isNotNull())
                .withColumn("_status_code", F.when(status.isNotNull(), F.xxhash64(status))))

    rolled = (coded(lines).groupBy(*keys)
              .agg(X.to_money(F.coalesce(F.sum(X.line_amount("qty", "billing_price")), F.lit(0)))
                   .alias("marketplace_amount"),
                   X.to_money(F.coalesce(F.sum("points"), F.lit(0))).alias("points"),
                   first_non_null("_status_code").alias("_status_code"),
                   first_non_null("bank_order_id").alias("bank_order_id"),
                   first_non_null("bank_order_date").alias("bank_order_date"),
                   F.count(F.lit(1)).alias("n_lines")))
    names = (coded(lines if originals is None else originals).where(status.isNotNull()).select("_status_code", "offer_status").distinct()
             .groupBy("_status_code")
             .agg(F.count(F.lit(1)).alias("_texts"), F.first("offer_status").alias("_text"))
             .select("_status_code",
                     F.when(F.col("_texts") > 1, F.raise_error(F.lit("status hash collision")))
                     .otherwise(F.col("_text")).alias("order_status")))
    return (rolled.join(names, "_status_code", "left")
            .select(*keys, "marketplace_amount", "points", "order_status", "bank_order_id",
                    "bank_order_date", "n_lines"))


def order_rollup(lines: DataFrame) -> DataFrame:
    """One row per order from typed order lines.

    marketplace_amount and points are sums (0 when nothing contributes);
    status, payout batch and its date are each the first non-null value in
    line order, chosen independently.  Lines without an order id are dropped.
    The aggregation is partial-then-final, so an order holding a large share
    of all lines is combined map-side before the shuffle.
    """
    return order_rollup_by(lines, [])


def months_before(day: dt.date, months: int) -> dt.date:
    """Same calendar day ``months`` earlier, clamped to the month's end."""
    total = day.year * 12 + (day.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


@dataclass(frozen=True)
class FetchWindow:
    """Which order lines a monthly run fetches: shops (None: every line, also without a shop) and trailing months."""
    campaigns: tuple[int, ...] | None = MAIN_CAMPAIGNS
    months: int = 3

    def has_campaign(self) -> F.Column:
        return F.lit(True) if self.campaigns is None else F.coalesce(F.col("campaign_id").isin(list(self.campaigns)), F.lit(False))


def report_window(raw_lines: DataFrame, as_of: dt.date, window: FetchWindow = FetchWindow()) -> DataFrame:
    """Order lines a monthly run fetches: chosen shops, trailing months.

    Both ends are whole calendar days and inclusive.  The bounds are
    timestamp literals on the raw column, so the filter reaches the scan.
    """
    start = months_before(as_of, window.months)
    end = as_of + dt.timedelta(days=1)
    return raw_lines.where(
        window.has_campaign()
        & (F.col("order_date") >= F.lit(start.isoformat()).cast("timestamp_ntz"))
        & (F.col("order_date") < F.lit(end.isoformat()).cast("timestamp_ntz")))


def window_rollups(raw_lines: DataFrame, run_months: Sequence[dt.date], windows: Sequence[FetchWindow] = (FetchWindow(),)) -> DataFrame:
    """Order rollups of many monthly runs and fetch windows in one pass over the lines.

    The run of month M fetches order days from M's last day minus the window's
    months through M's last day.  A line dated D can only be fetched by the
    runs of D's month and as many after it, so each line is copied at most so
    often per window before the exact check, instead of scanning all lines
    once per run.  Returns the rollup columns plus ``window`` (position in
    ``windows``) and ``window_month`` (first day of M).
    """
    wanted = [m.isoformat() for m in run_months]
    fetched = F.lit(False)
    for window in windows:
        fetched = fetched | window.has_campaign()
    typed = ingest.order_lines(raw_lines.where(F.col("order_date").isNotNull() & fetched).select(*ingest.LINE_COLUMNS))
    nowhere = F.array().cast("array<struct<window: int, back: int, months: int>>")

    def candidates(at: int, window: FetchWindow) -> F.Column:
        runs = F.transform(F.sequence(F.lit(0), F.lit(window.months)), lambda back: F.struct(
            F.lit(at).alias("window"), back.alias("back"), F.lit(window.months).alias("months")))
        return F.when(window.has_campaign(), runs).otherwise(nowhere)

    copied = (typed.withColumn("_day", F.col("order_date").cast("date"))
              .withColumn("_run", F.explode(F.concat(*[candidates(at, window) for at, window in enumerate(windows)])))
              .withColumn("window", F.col("_run.window"))
              .withColumn("window_month", F.add_months(F.trunc("_day", "month"), F.col("_run.back")))
              .withColumn("_end", F.last_day("window_month"))
              .where(F.col("window_month").isin(wanted)
                     & (F.col("_day") >= F.add_months("_end", -F.col("_run.months")))
                     & (F.col("_day") <= F.col("_end"))))
    return order_rollup_by(copied, ["window", "window_month"], typed)
