"""Run one job from the command line.

    python -m payledger list
    python -m payledger <job> <source_dir> [--out <folder>] [--show N]
    python -m payledger monthly <source_dir> --ledger <folder> --month YYYY-MM

The result is written as Parquet to ``--out`` when given; otherwise its
first rows are printed.  ``monthly`` runs one month on the latest complete
ledger in ``--ledger`` and commits a new one; rerunning it after a stop is
safe.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from payledger.jobs import audits, claims, core, ledger, models, monitoring, reports
from payledger.session import build_session
from payledger.sources.ledger_store import LedgerStore

MODULES = [core, ledger, reports, audits, claims, monitoring, models]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            runnable = ([p.name for p in params[:2]] == ["spark", "source_dir"]
                        and all(p.default is not p.empty for p in params[2:]))
            if fn.__module__ == module.__name__ and runnable:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="payledger")
    parser.add_argument("job")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--ledger")
    parser.add_argument("--month")
    args = parser.parse_args(argv)
    if args.job == "monthly":
        if not (args.source_dir and args.ledger and args.month):
            parser.error("monthly needs source_dir, --ledger and --month")
        month = dt.datetime.strptime(args.month, "%Y-%m").date()
        spark = build_session()
        docs = ledger.continue_ledger(spark, args.source_dir, LedgerStore(spark, args.ledger), month)
        docs.show(args.show, truncate=False)
        return 0
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.source_dir:
        parser.error(f"unknown job or missing source_dir: {args.job}")
    spark = build_session()
    result = available[args.job](spark, args.source_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
