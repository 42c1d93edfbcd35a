from payledger.__main__ import jobs


def test_cli_lists_runnable_jobs():
    found = jobs()
    assert {"reconcile_first_run", "order_rollup", "frequent_skus", "payout_forecast"} <= set(found)
    assert "continue_ledger" not in found and "monthly_run" not in found


def test_monthly_command_commits_one_run_per_call(spark, small_dir, scratch):
    from payledger.__main__ import main
    from payledger.sources.ledger_store import LedgerStore
    for month in ("2025-05", "2025-06"):
        assert main(["monthly", small_dir, "--ledger", f"{scratch}/ledger", "--month", month,
                     "--show", "1"]) == 0
    latest = LedgerStore(spark, f"{scratch}/ledger").latest()
    assert latest.run_no == 2
    assert latest.docs.count() == latest.docs.select("doc_no").distinct().count()
