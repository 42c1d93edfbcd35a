"""Ledger jobs: first runs, monthly runs, replays and restarts."""

from __future__ import annotations

import calendar
import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.jobs.core import FIRST_RUN, first_run_ledger
from payledger.jobs.inputs import Inputs
from payledger.operators import orders as O
from payledger.operators import settlements as S
from payledger.plans import ledger_reports as L
from payledger.plans import publish
from payledger.plans import reconcile as R
from payledger.session import fresh_output_dir
from payledger.sources import ingest, saved_sheet
from payledger.sources.document_table import DocumentTable
from payledger.sources.ledger_store import LedgerStore, empty_ledger, write_table
from payledger.sources.verdict_history import VerdictHistory

# The stored run of the incremental example: exports up to May 2025, then June.
PRIOR_MONTH = dt.date(2025, 5, 1)
NEXT_MONTH = dt.date(2025, 6, 1)


def month_end(month: dt.date) -> dt.date:
    return month.replace(day=calendar.monthrange(month.year, month.month)[1])


def _store(spark: SparkSession, job: str, out_dir: str | None) -> LedgerStore:
    return LedgerStore(spark, out_dir or fresh_output_dir(spark, job))


def _first_run(spark: SparkSession, source_dir: str, out_dir: str | None, policy: str,
               job: str) -> DataFrame:
    inp = Inputs(spark, source_dir)
    store = _store(spark, job, out_dir)
    params = R.RunParams(FIRST_RUN.points_month, FIRST_RUN.as_of, run_no=1, policy=policy)
    ledger = R.reconcile_run(store, inp.erp_docs(), inp.lines(), inp.settlements(), inp.roles(),
                             params, label="first run")
    return ledger.docs.select(*R.DOC_COLUMNS)


def reconcile_first_run(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """First run over all exports, order lines and settlements; writes the ledger."""
    return _first_run(spark, source_dir, out_dir, R.POLICY_LAST, "reconcile_first_run")


def reconcile_sum_policy(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """First run where every discovered batch of a settlement period is booked."""
    return _first_run(spark, source_dir, out_dir, R.POLICY_SUM, "reconcile_sum_policy")


@dataclass
class MonthlyInputs:
    """Inputs shared by a sequence of monthly runs, computed once.

    ``rollups`` holds the order rollup of every run's fetch window
    (``window`` and ``window_month`` partitions); ``sums`` the settlement sums
    per payout batch, order and kind.  Runs read their own partition instead
    of scanning all order lines and settlements again.
    """
    rollups: DataFrame
    sums: DataFrame
    documents: DataFrame
    windows: list[O.FetchWindow]

    def rollup(self, month: dt.date, window: O.FetchWindow) -> DataFrame:
        at = self.windows.index(window)
        return self.rollups.where((F.col("window_month") == F.lit(month)) & (F.col("window") == at)).drop("window_month", "window")

    def rollups_of(self, months: list[dt.date], run_of: F.Column, window: O.FetchWindow) -> DataFrame:
        """What the runs of these months fetch, with ``at_run`` for their month."""
        return (self.rollups.where((F.col("window") == self.windows.index(window)) & F.col("window_month").isin(months))
                .withColumn("at_run", run_of[F.col("window_month")]))

    def docs(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """Typed ERP rows of export months in [first, last], read by partition."""
        cond = F.lit(True)
        if first is not None:
            cond = cond & (F.col("export_month") >= F.lit(first))
        if last is not None:
            cond = cond & (F.col("export_month") <= F.lit(last))
        return self.documents.where(cond).drop("export_month")


def prepare_months(root: str, inp: Inputs, months: list[dt.date], settings: Iterable[R.RunSettings] = (R.RunSettings(),)) -> MonthlyInputs:
    """Write the inputs of these months' runs, for all given settings at once, in a new folder under ``root``."""
    folder = f"{root}/inputs/{uuid.uuid4().hex[:8]}"
    windows = list(dict.fromkeys(s.window for s in settings))
    (O.window_rollups(inp.lines_raw(ingest.LINE_COLUMNS), months, windows)
     .write.partitionBy("window", "window_month").parquet(f"{folder}/window_rollups"))
    sums = write_table(S.settlement_sums(inp.settlements()), f"{folder}/settlement_sums")
    ingest.write_documents(inp.erp_docs(), f"{folder}/documents")
    return MonthlyInputs(inp.spark.read.parquet(f"{folder}/window_rollups"), sums,
                         inp.spark.read.parquet(f"{folder}/documents"), windows)


def monthly_run(store: LedgerStore, inp: Inputs, month: dt.date, new_docs: DataFrame,
                settlements: DataFrame | None = None,
                prepared: MonthlyInputs | None = None,
                prior: R.Ledger | None = None,
                settings: R.RunSettings = R.RunSettings()) -> R.Ledger:
    """One monthly run on the store's latest complete ledger (or on ``prior``).

    Fetches the order lines that ``settings`` choose up to the month's last
    day, keeps them as the month's order report next to the ledger, books
    that month's points and commits a new run.  With ``prepared`` inputs the
    lines were fetched and rolled up before.
    """
    if prior is None:
        prior = store.before(month.isoformat())
    as_of = month_end(month)
    params = R.RunParams(points_month=month.month, as_of=as_of, run_no=prior.run_no + 1, policy=settings.policy)
    if prepared is not None:
        settled = settlements if settlements is not None else prepared.sums
        return R.reconcile_run(store, new_docs, None, settled, inp.roles(), params, prior=prior,
                               label=month.isoformat(), rollup=prepared.rollup(month, settings.window))
    fetched = write_table(O.report_window(inp.lines_raw(ingest.LINE_COLUMNS), as_of, settings.window),
                          f"{store.root}/order_reports/month={month.isoformat()}/{uuid.uuid4().hex[:8]}")
    settled = settlements if settlements is not None else inp.settlements()
    return R.reconcile_run(store, new_docs, inp.lines(fetched), settled, inp.roles(), params,
                           prior=prior, label=month.isoformat())


def reconcile_incremental(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """A June run on the ledger stored by a run over all exports up to May."""
    return incremental_ledger(spark, source_dir, out_dir or fresh_output_dir(spark, "reconcile_incremental")).docs.select(*R.DOC_COLUMNS)


def incremental_ledger(spark: SparkSession, source_dir: str, out_dir: str, settings: R.RunSettings = R.RunSettings(),
                       prepared: MonthlyInputs | None = None) -> R.Ledger:
    """The stored ledger after the May run (all exports up to then) and the June run."""
    inp = Inputs(spark, source_dir)
    store = LedgerStore(spark, out_dir)
    prepared = prepared or prepare_months(out_dir, inp, [PRIOR_MONTH, NEXT_MONTH], [settings])
    start = store.before_month(PRIOR_MONTH)
    months = [PRIOR_MONTH, NEXT_MONTH]
    runs = _planned_runs(store, months, start, settings)
    numbers = _run_numbers(months, runs)
    docs = (prepared.documents.where(F.col("export_month") <= F.lit(NEXT_MONTH))
            .withColumn("at_run", numbers[F.greatest("export_month", F.lit(PRIOR_MONTH))]).drop("export_month"))
    return R.reconcile_months(store, docs, prepared.rollups_of(months, numbers, settings.window), prepared.sums, inp.roles(), runs, start)[-1]


def _planned_runs(store: LedgerStore, months: list[dt.date], start: R.Ledger, settings: R.RunSettings) -> list[R.PlannedRun]:
    return [R.PlannedRun(store.new_run(run_no), month.isoformat(), R.RunParams(month.month, month_end(month), run_no, settings.policy))
            for run_no, month in enumerate(months, start.run_no + 1)]


def _run_numbers(months: list[dt.date], runs: list[R.PlannedRun]) -> F.Column:
    """From month to run: one number per month."""
    return F.create_map(*[F.lit(x) for month, r in zip(months, runs, strict=True) for x in (month, r.params.run_no)])


# Settings to choose from before a real run.  Each differs from the default in one respect.
COMPARED_SETTINGS = {
    "default": R.RunSettings(),
    "year_window": R.RunSettings(O.FetchWindow(months=12)),
    "all_shops": R.RunSettings(O.FetchWindow(campaigns=None)),
    "all_batches": R.RunSettings(policy=R.POLICY_SUM),
}


def run_setting_effects(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """What shops, window length and batch policy do to the verdicts of a monthly run.

    All settings share one pass over the order lines.
    """
    out = out_dir or fresh_output_dir(spark, "run_setting_effects")
    prepared = prepare_months(out, Inputs(spark, source_dir), [PRIOR_MONTH, NEXT_MONTH], COMPARED_SETTINGS.values())
    counts = [L.verdict_totals(incremental_ledger(spark, source_dir, f"{out}/{name}", settings, prepared).docs)
              .select(F.lit(name).alias("setting"), "*") for name, settings in COMPARED_SETTINGS.items()]
    return reduce(DataFrame.unionByName, counts)


def continue_ledger(spark: SparkSession, source_dir: str, store: LedgerStore,
                    month: dt.date = NEXT_MONTH) -> DataFrame:
    """(Re)run one month on the latest complete ledger in ``store``.

    Safe to repeat after a stop: an interrupted attempt was never committed,
    so the rerun starts again from the last complete ledger, and rerunning a
    completed month changes nothing.
    """
    inp = Inputs(spark, source_dir)
    ledger = monthly_run(store, inp, month, inp.erp_docs_of_months(first=month, last=month))
    return ledger.docs.select(*R.DOC_COLUMNS)


def export_months(inp: Inputs) -> list[dt.date]:
    """The export months present, ascending (a small list: one per month).

    A file whose name holds no month stops the job: its rows belong to no run.
    """
    rows = (inp.erp_raw(["export_file"]).select(ingest.export_month().alias("m"))
            .distinct().orderBy("m").collect())
    if rows and rows[0].m is None:
        raise ValueError("an export file has no month in its name")
    return [r.m for r in rows]


def run_months(store: LedgerStore, inp: Inputs, months: list[dt.date], prior: R.Ledger | None = None,
               settings: R.RunSettings = R.RunSettings(), replaced: Mapping[dt.date, DataFrame] | None = None,
               after: Callable[[dt.date, R.Ledger], None] | None = None, prepared: MonthlyInputs | None = None) -> R.Ledger:
    """Run these months in order, each on the ledger of the one before, and commit every month's ledger.

    The first starts from ``prior``, by default the ledger stored before its month, so a repeated sequence comes to the
    same ledgers.  ``replaced`` gives typed ERP rows to use instead of a month's export.  ``after`` is called with each month's ledger.
    ``prepared`` inputs, made for all of these months and the settings' window, can serve several sequences.
    """
    if not months:
        return prior or store.latest_or_empty()
    start = prior or store.before_month(months[0])
    prepared = prepared or prepare_months(store.root, inp, months, [settings])
    runs = _planned_runs(store, months, start, settings)
    run_of = _run_numbers(months, runs)
    replaced = replaced or {}
    exported = prepared.documents.where(F.col("export_month").isin([m for m in months if m not in replaced]))
    docs = reduce(DataFrame.unionByName, [docs.withColumn("at_run", run_of[F.lit(month)]) for month, docs in replaced.items()],
                  exported.withColumn("at_run", run_of[F.col("export_month")]).drop("export_month"))
    ledgers = R.reconcile_months(store, docs, prepared.rollups_of(months, run_of, settings.window), prepared.sums, inp.roles(), runs, start)
    for month, ledger in zip(months, ledgers, strict=True):
        if after:
            after(month, ledger)
    return ledgers[-1]


def replay_monthly_runs(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every monthly export in month order, persisting the ledger after each.

    Each month that has an export gets a run.
    """
    inp = Inputs(spark, source_dir)
    return run_months(_store(spark, "replay_monthly_runs", out_dir), inp, export_months(inp)).docs.select(*R.DOC_COLUMNS)


def replay_monthly_runs_sum_policy(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The monthly replay with every payout batch of a period booked, also those that earlier runs found."""
    inp = Inputs(spark, source_dir)
    store = _store(spark, "replay_monthly_runs_sum_policy", out_dir)
    return run_months(store, inp, export_months(inp), settings=R.RunSettings(policy=R.POLICY_SUM)).docs.select(*R.DOC_COLUMNS)


def ledger_verdict_history(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """When each document's total, verdict or status changed over the monthly runs."""
    inp = Inputs(spark, source_dir)
    out = out_dir or fresh_output_dir(spark, "ledger_verdict_history")
    store, history = LedgerStore(spark, f"{out}/ledger"), VerdictHistory(spark, f"{out}/history")
    run_months(store, inp, export_months(inp), after=lambda month, ledger: history.record(month, store.rejudged(ledger)))
    return history.table()


def redo_from(store: LedgerStore, inp: Inputs, month: dt.date, corrected: DataFrame,
              settings: R.RunSettings = R.RunSettings(), prepared: MonthlyInputs | None = None) -> R.Ledger:
    """Run ``month`` anew with a corrected export (typed ERP rows), then every later export month.

    The runs start from the ledger stored before that month.  Readers see the old ledger until the last of them is
    committed, unless the old runs ended earlier.  Doing it again with the same export changes nothing.  ``prepared``
    inputs are those of ``run_months``.
    """
    later = [m for m in export_months(inp) if m > month]
    return run_months(store, inp, [month, *later], store.before_month(month), settings, {month: corrected}, prepared=prepared)


# The old sheet covers January-March 2024; the migration continues with April.
MIGRATION_MONTH = dt.date(2024, 4, 1)


def store_imported_ledger(store: LedgerStore, imported: R.Ledger, label: str = "imported sheet") -> R.Ledger:
    """Write the ledger that a sheet holds as run 0 and commit it; its columns, zeros included, are its periods."""
    run = store.new_run(0)
    columns = imported.entries.select("period", "kind").distinct().collect()
    totals = imported.entries.groupBy("doc_no").agg(F.sum("amount").alias("_total"))
    nothing = F.array().cast("array<struct<period: date, kind: string, amount: decimal(18,2)>>")
    docs = (imported.docs.join(totals, "doc_no", "left")
            .withColumns({"total_settled": F.coalesce("_total", F.lit(0)).cast("decimal(18,2)"), "booked": nothing,
                          "changed": F.lit(True), "rejudged": F.lit(True)}))
    store.write_documents(run, docs)
    store.write_entries(run, imported.entries.where("amount != 0"))
    return store.commit(0, run, label, empty_ledger(store.spark), {(r.period, r.kind) for r in columns}, all_documents=True)


def _run_on_sheet(store: LedgerStore, inp: Inputs, sheet: R.Ledger, month: dt.date) -> R.Ledger:
    """One monthly run that starts from the ledger a sheet holds."""
    prior = store_imported_ledger(store, sheet)
    return monthly_run(store, inp, month, inp.erp_docs_of_months(first=month, last=month), prior=prior)


def _saved_ledger(inp: Inputs) -> R.Ledger:
    cells = inp.cells()
    saved_sheet.check_headers(cells)
    return saved_sheet.import_ledger(cells)


def migrate_saved_ledger_run(spark: SparkSession, source_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Import the old sheet as the prior ledger, then run April 2024 on it."""
    inp = Inputs(spark, source_dir)
    store = _store(spark, "migrate_saved_ledger_run", out_dir)
    return _run_on_sheet(store, inp, _saved_ledger(inp), MIGRATION_MONTH).docs.select(*R.DOC_COLUMNS)


def monthly_sheet_cycle(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """April and May 2024 as people run them: each month starts from the last published sheet and publishes the next.

    Comments that someone writes into a published sheet stay with their documents.
    """
    inp = Inputs(spark, source_dir)
    out = out_dir or fresh_output_dir(spark, "monthly_sheet_cycle")
    sheet = _saved_ledger(inp)
    for month in (MIGRATION_MONTH, dt.date(2024, 5, 1)):
        sheet = next_sheet(inp, sheet, month, f"{out}/{month:%Y-%m}")
    return sheet.docs.select("doc_no", "report_month", "order_id", "erp_amount", "marketplace_amount", "order_status",
                             "total_settled", "verdict", "comment")


def next_sheet(inp: Inputs, sheet: R.Ledger, month: dt.date, out_dir: str) -> R.Ledger:
    """Run a month on the ledger read from a sheet, publish it under ``out_dir``/sheet, and read that sheet back."""
    ledger = _run_on_sheet(LedgerStore(inp.spark, f"{out_dir}/ledger"), inp, sheet, month)
    publish.publish(ledger, f"{out_dir}/sheet")
    return saved_sheet.ledger_of_sheet(publish.read_sheet(inp.spark, f"{out_dir}/sheet"))


def ledger_migration_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Old sheet's accruals and returns against what the first run books."""
    inp = Inputs(spark, source_dir)
    cells = inp.cells()
    money = F.col("kind").isin("accrual", "return")
    imported = saved_sheet.import_ledger(cells)
    saved = imported.entries.where(money).withColumnRenamed("amount", "saved_amount")
    saved_docs = imported.docs.select("doc_no")
    periods = (cells.select(saved_sheet.period_of_header(F.col("header")).alias("p"))
               .where(F.col("p").isNotNull()).select("p.period").distinct())
    recomputed = (first_run_ledger(inp).entries.where(money)
                  .join(saved_docs, "doc_no", "left_semi")
                  # The sheet's periods are its columns: a short list.
                  .join(F.broadcast(periods), "period", "left_semi")
                  .select("doc_no", "period", "kind", F.col("amount").alias("recomputed_amount")))
    both = saved.join(recomputed, ["doc_no", "period", "kind"], "full_outer")
    zero = F.lit(0).cast("decimal(18,2)")
    return (both.select("doc_no", "period", "kind",
                        F.coalesce("saved_amount", zero).cast("decimal(18,2)").alias("saved_amount"),
                        F.coalesce("recomputed_amount", zero).cast("decimal(18,2)")
                        .alias("recomputed_amount"))
            .withColumn("diff", (F.col("saved_amount") - F.col("recomputed_amount"))
                        .cast("decimal(18,2)"))
            .where(F.col("diff") != 0))


def merge_monthly_exports(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every monthly export, in month order, into the insert-only documents table."""
    inp = Inputs(spark, source_dir)
    table = DocumentTable(spark, out_dir or fresh_output_dir(spark, "merged_documents"))
    raw = inp.erp_raw(["doc_no", "row_seq", "export_file", "doc_date", "order_id", "amount",
                       "author"])
    months = export_months(inp)
    # The backlog of months is merged in one pass; the latest month is then
    # merged again on its own, which must leave the table as it is.
    table.merge_months(raw.withColumn("merge_month", ingest.export_month()))
    if months:
        table.merge_month(raw.where(ingest.export_month() == F.lit(months[-1])), months[-1])
    return table.table()


def publish_ledger_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the first reconciliation and publish its ledger as the wide CSV sheet."""
    out = out_dir or fresh_output_dir(spark, "ledger_report")
    inp = Inputs(spark, source_dir)
    ledger = R.reconcile_run(LedgerStore(spark, f"{out}/ledger"), inp.erp_docs(), inp.lines(), inp.settlements(), inp.roles(),
                             FIRST_RUN, label="first run")
    return publish.publish(ledger, f"{out}/sheet")


def publish_latest(store: LedgerStore, path: str) -> DataFrame:
    """Publish the latest committed ledger as it is stored, without a run."""
    ledger = store.latest()
    if ledger is None:
        raise ValueError(f"no committed ledger in {store.root}")
    return publish.publish(ledger, path)


def publish_stored_ledger(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The sheet of the ledger that the May and June runs store, its period columns as two arrays."""
    out = out_dir or fresh_output_dir(spark, "publish_stored_ledger")
    incremental_ledger(spark, source_dir, f"{out}/ledger")
    return publish.with_period_arrays(publish_latest(LedgerStore(spark, f"{out}/ledger"), f"{out}/sheet"))
