"""Rollups of many fetch windows in one pass equal one rollup per window."""

import datetime as dt

from payledger.jobs.inputs import Inputs
from payledger.operators import orders as O
from payledger.sources import ingest


def test_window_rollups_equal_separate_windows(spark, odd_dir):
    inp = Inputs(spark, odd_dir)
    raw = inp.lines_raw(ingest.LINE_COLUMNS)
    months = [dt.date(2024, 2, 1), dt.date(2024, 12, 1), dt.date(2025, 3, 1), dt.date(2025, 5, 1)]
    windows = [O.FetchWindow(), O.FetchWindow(None, 3), O.FetchWindow(months=12)]
    together = O.window_rollups(raw, months, windows).cache()
    for at, window in enumerate(windows):
        for m in months:
            as_of = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
            alone = O.order_rollup(ingest.order_lines(O.report_window(raw, as_of, window).select(*ingest.LINE_COLUMNS)))
            got = together.where((together.window_month == m) & (together.window == at)).drop("window_month", "window")
            assert sorted(map(tuple, got.collect())) == sorted(map(tuple, alone.collect()))
