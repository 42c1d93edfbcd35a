"""Estimates against brute force, sample properties, and model quality."""

import datetime as dt
import math
from decimal import Decimal

import builders as B
from payledger.functions import vocabulary as V
from payledger.jobs import monitoring, reports
from payledger.jobs.core import first_run_ledger
from payledger.jobs.inputs import Inputs
from payledger.plans import ledger_reports as L
from payledger.plans import models as M


def test_distinct_orders_within_five_percent(spark, odd_dir):
    got = {r.bank_order_id: (r.approx_orders, r.n_rows)
           for r in monitoring.approx_distinct_orders_per_batch(spark, odd_dir).collect()}
    raw = Inputs(spark, odd_dir).settlements_raw(["bank_order_id", "order_id"]).collect()
    exact = {}
    for r in raw:
        seen, n = exact.setdefault(r.bank_order_id, (set(), [0]))
        n[0] += 1
        if r.order_id is not None:
            seen.add(r.order_id)
    assert set(got) == set(exact)
    for b, (seen, n) in exact.items():
        assert got[b][1] == n[0]
        assert abs(got[b][0] - len(seen)) <= 0.05 * max(len(seen), 1)


def test_quantiles_within_five_percent(spark, odd_dir):
    got = {r.kind: r for r in monitoring.approx_settlement_quantiles(spark, odd_dir).collect()}
    raw = Inputs(spark, odd_dir).settlements_raw(["report_member", "transaction_sum"]).collect()
    for kind, member in [(V.KIND_ACCRUAL, V.ACCRUALS_MEMBER), (V.KIND_RETURN, V.RETURNS_MEMBER)]:
        values = sorted(float(r.transaction_sum) for r in raw
                        if r.report_member == member and r.transaction_sum is not None)
        assert got[kind].n_values == len(values)
        for name, p in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            exact = values[max(0, math.ceil(p * len(values)) - 1)]
            assert abs(getattr(got[kind], name) - exact) <= 0.05 * abs(exact)


def test_frequent_skus_hold_every_heavy_offer(spark, odd_dir):
    got = {r.offer_sku: r.approx_lines for r in monitoring.frequent_skus(spark, odd_dir).collect()}
    skus = [r.offer_sku for r in Inputs(spark, odd_dir).lines_raw(["offer_sku"]).collect()]
    n = len(skus)
    counts = {}
    for s in skus:
        if s is not None:
            counts[s] = counts.get(s, 0) + 1
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.009 * n and abs(got[s] - counts[s]) <= 0.001 * n for s in got)


def test_audit_sample_is_a_stable_subset_with_every_verdict(spark, small_dir):
    docs = first_run_ledger(Inputs(spark, small_dir)).docs
    a = L.audit_sample(docs, 0.01, seed=3).collect()
    b = L.audit_sample(docs.repartition(5), 0.01, seed=3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert {r.verdict for r in a} == {r.verdict for r in docs.select("verdict").distinct().collect()}
    assert len({r.doc_no for r in a}) == len(a)


def test_sampling_rate_on_a_large_stratum(spark):
    docs = spark.range(20000).selectExpr("concat('DOC', id) AS doc_no", "'ок' AS verdict",
                                         "id AS order_id", "1.00 AS marketplace_amount",
                                         "1.00 AS total_settled")
    n = L.audit_sample(docs, 0.01, seed=5).count()
    assert 100 <= n <= 300


def test_risk_model_beats_chance_on_held_out_documents(spark):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    inputs = Inputs(spark, folder)
    features = M.risk_features(first_run_ledger(inputs).docs, inputs.lines(), inputs.roles())
    scores, auc = M.underpayment_risk(features)
    assert auc > 0.6
    assert scores.count() == features.count()


def test_forecast_extends_a_straight_line(spark):
    rows = []
    for i in range(-17, 13):
        ts = dt.datetime(2025 + (i - 1) // 12, (i - 1) % 12 + 1, 10, 12, 0)
        rows.append(B.settled(1, B.ACCRUALS, i, "buyer_payment", f"{3000 + 100 * i}.00", ts, ts))
    rows.append(B.settled(1, B.ACCRUALS, 99, "buyer_payment", "5.00", dt.datetime(2026, 1, 3), None))
    money = spark.createDataFrame(rows, B.SETTLED)
    from payledger.sources import ingest
    out = M.payout_forecast(ingest.settlements(money), horizon=2)
    assert out.where("row_kind = 'history'").count() == 30
    ahead = {r.month: r.forecast for r in out.where("row_kind = 'forecast'").collect()}
    # The 30 months up to 2025-12 end at 4200; the line continues through 2026-01 (4300).
    expected = {dt.date(2026, 2, 1): 4400.0, dt.date(2026, 3, 1): 4500.0}
    assert set(ahead) == set(expected)
    assert all(abs(ahead[k] - v) < 1e-6 for k, v in expected.items())


def test_planted_outlier_is_flagged(spark):
    rows = [B.settled(5, B.ACCRUALS, i, "buyer_payment", f"{100 + i % 7}.00") for i in range(1, 60)]
    rows.append(B.settled(5, B.ACCRUALS, 500, "buyer_payment", "25000.00"))
    from payledger.sources import ingest
    money = ingest.settlements(spark.createDataFrame(rows, B.SETTLED))
    billed = spark.createDataFrame([(i, Decimal("105.00")) for i in range(1, 60)] + [(500, Decimal("200.00"))],
                                   "order_id bigint, marketplace_amount decimal(18,2)")
    flagged = [r.order_id for r in M.settlement_anomaly_scores(money, billed).where("flagged").collect()]
    assert flagged == [500]


def test_top_underpaid_is_ranked(spark, small_dir):
    top = reports.top_underpaid_orders(spark, small_dir).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all(a.shortfall > b.shortfall or (a.shortfall == b.shortfall and a.doc_no < b.doc_no)
               for a, b in zip(top, top[1:]))
