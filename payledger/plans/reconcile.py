"""Reconciliation runs: documents in, a ledger with verdicts out.

One run, given the stored ledger (empty on the first run), does:

1. append the month's ERP rows after the stored ones; the first row per
   doc_no wins, so a stored document beats its re-export;
2. roll the fetched order lines up per order and refresh each document's
   marketplace amount and status with the new non-null values;
3. discover the payout batches the documents' orders name, and pick the
   batch(es) booked per settlement period;
4. book, for every document, its order's accruals and returns of those
   batches, plus the order's loyalty points for documents of the points
   month; every (period, kind) the run books replaces the stored one for
   all documents, other periods carry over;
5. total the entries, compare with the marketplace amount, and mark
   auto-imported documents that a manager re-entered as cancelled.

A stored run writes what it changes and nothing else (see ``sources.ledger_store``): a document's new total is its
stored one, less the entries that are replaced, plus the new ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.functions import expressions as X
from payledger.functions import vocabulary as V
from payledger.operators import batches as B
from payledger.operators import documents as D
from payledger.operators import orders as O
from payledger.operators import settlements as S
from payledger.operators import joins as J
from payledger.sources.ledger_store import (BATCHES, DOC_COLUMNS, ENTRY_COLUMNS, MAX_DOCUMENT_RUNS, STATE_COLUMNS, Ledger,
                                           LedgerStore, Period, StoredLedger, empty_ledger, write_table)

POLICY_LAST = "last"
POLICY_SUM = "sum"
ENTRIES_TYPE = "array<struct<period: date, kind: string, amount: decimal(18,2)>>"
# Largest number of booked payout batches that is broadcast into the settlements join.
MAX_BROADCAST_BATCHES = 1_000_000


@dataclass(frozen=True)
class RunSettings:
    """What staff choose for their monthly runs: the order lines to fetch, and how batches of one period are booked."""
    window: O.FetchWindow = O.FetchWindow()
    policy: str = POLICY_LAST


@dataclass(frozen=True)
class RunParams:
    """Parameters of one monthly run."""
    points_month: int
    as_of: dt.date
    run_no: int = 1
    policy: str = POLICY_LAST


def ledger_rows(prior: Ledger, new_docs: DataFrame, run_no: int | Column) -> DataFrame:
    """Stored documents followed by the new export rows, all in ledger order.

    ``new_docs`` are typed ERP rows (see ``sources.ingest.erp_documents``);
    they get ``run_no`` so they sort after everything stored.  A stored
    document comes with its older versions, which ``first_rows`` leaves out.
    """
    stored = prior.versions.select(*STATE_COLUMNS)
    new = (new_docs.withColumns({"run_no": F.lit(run_no), "version": F.lit(run_no)})
           .withColumn("comment", F.lit(None).cast("string")))
    return stored.unionByName(new, allowMissingColumns=True).select(*STATE_COLUMNS)


def first_rows(rows: DataFrame) -> DataFrame:
    """The first ledger row of each document, in its newest version."""
    return D.keep_first(rows, "doc_no", ["run_no", "row_seq", F.desc("version")])


def refreshed_documents(rows: DataFrame, rollup: DataFrame, roles: DataFrame, booked: DataFrame | None = None) -> DataFrame:
    """First row per doc_no, refreshed from the rollup, with author role and manager counts.

    ``rows`` are ledger rows, or first rows with further columns, which stay.
    A non-null rolled-up amount or status replaces the stored one; a null
    leaves it.  ``order_points`` carries the order's points for booking, and
    ``stored`` the values before the run.  ``booked`` (``order_id`` and
    further columns) joins in place.  All order-level joins use the same
    spread key, so the documents are shuffled once by order.
    """
    extra = [c for c in rows.columns if c not in STATE_COLUMNS]
    docs = D.with_roles(rows if extra else first_rows(rows), roles)
    docs = J.spread_null_keys(docs, "order_id")
    fields = J.as_join_side(rollup.select("order_id",
                                          F.col("marketplace_amount").alias("_new_amount"),
                                          F.col("order_status").alias("_new_status"),
                                          F.col("points").alias("order_points")), "order_id")
    counts = (docs.where(~F.col(J.KEY_IS_NULL))
              .groupBy(J.JOIN_KEY, J.KEY_IS_NULL)
              .agg(F.count_if(F.col("role") == D.ROLE_MANAGER).alias("manager_docs")))
    keys = [J.JOIN_KEY, J.KEY_IS_NULL]
    docs = docs.join(fields, keys, "left").join(counts, keys, "left")
    if booked is not None:
        docs = docs.join(J.as_join_side(booked, "order_id"), keys, "left")
        extra += [c for c in booked.columns if c != "order_id"]
    judged = ["marketplace_amount", "order_status", "total_settled", "verdict"]
    return docs.select(
        *[c for c in STATE_COLUMNS if c not in judged],
        F.coalesce("_new_amount", "marketplace_amount").alias("marketplace_amount"),
        F.coalesce("_new_status", "order_status").alias("order_status"),
        "order_points", "role", "manager_docs", F.struct(*judged).alias("stored"), *extra)


def booked_batches(rows: DataFrame, rollup: DataFrame, policy: str) -> DataFrame:
    """Batches booked by the run: (bank_order_id, settlement_period).

    With the default policy each settlement period books only the batch
    discovered last; with ``policy="sum"`` every discovered batch counts.
    """
    discovered = B.discover_bank_batches(rows, rollup)
    if policy == POLICY_SUM:
        return discovered.select("bank_order_id", "settlement_period")
    if policy != POLICY_LAST:
        raise ValueError(f"unknown batch policy: {policy}")
    # One row per settlement month: bounded by the calendar, safe to broadcast.
    return F.broadcast(B.period_batch_choice(discovered).select("bank_order_id", "settlement_period"))


def new_entries(docs: DataFrame, settlements: DataFrame, booked: DataFrame,
                params: RunParams) -> DataFrame:
    """Entries the run books: batch money per order and points, zeros left out."""
    sums = S.order_period_sums(settlements, booked)
    money = (docs.where(F.col("order_id").isNotNull()).select("doc_no", "order_id")
             .join(sums, "order_id").select(*ENTRY_COLUMNS))
    points = (docs.where(F.col("report_month") == params.points_month)
              .select("doc_no", X.points_period(params.points_month, params.as_of).alias("period"),
                      F.lit(V.KIND_POINTS).alias("kind"), F.col("order_points").alias("amount")))
    return (money.unionByName(points)
            .where(F.col("amount").isNotNull() & (F.col("amount") != 0)))


def touched_periods(booked: DataFrame, params: RunParams) -> DataFrame:
    """(period, kind) pairs the run books; stored entries of these are replaced."""
    spark = booked.sparkSession
    money_kinds = F.array(F.lit(V.KIND_ACCRUAL), F.lit(V.KIND_RETURN))
    money = (booked.select(F.col("settlement_period").alias("period")).distinct()
             .select("period", F.explode(money_kinds).alias("kind")))
    points = spark.range(1).select(X.points_period(params.points_month, params.as_of).alias("period"),
                                   F.lit(V.KIND_POINTS).alias("kind"))
    return money.unionByName(points)


def merged_entries(prior: Ledger, fresh: DataFrame, touched: DataFrame) -> DataFrame:
    """Stored entries of untouched periods plus the run's new entries."""
    kept = prior.entries.join(F.broadcast(touched), ["period", "kind"], "left_anti")
    return kept.select(*ENTRY_COLUMNS).unionByName(fresh.select(*ENTRY_COLUMNS))


def judged(docs: DataFrame) -> DataFrame:
    """Documents with ``total_settled`` get their verdict and the cancellation status."""
    return (docs.withColumn("verdict", X.verdict("total_settled", "marketplace_amount"))
            .withColumn("order_status", D.cancellation_status()))


def judged_documents(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """Totals from the entries, the verdict, and the cancellation status."""
    totals = entries.groupBy("doc_no").agg(F.sum("amount").alias("_total"))
    total = X.to_money(F.coalesce("_total", F.lit(0)))
    return judged(docs.join(totals, "doc_no", "left").withColumn("total_settled", total)).select(*STATE_COLUMNS)


@dataclass
class RunPlan:
    """The lazy pieces of one run, before anything is written."""
    rows: DataFrame
    rollup: DataFrame
    booked: DataFrame


def plan_run(prior: Ledger, new_docs: DataFrame, lines: DataFrame, roles: DataFrame,
             params: RunParams) -> RunPlan:
    rows = ledger_rows(prior, new_docs, params.run_no)
    rollup = O.order_rollup(lines)
    return RunPlan(rows, rollup, booked_batches(rows, rollup, params.policy))


def reconcile_rollup(prior: Ledger, new_docs: DataFrame, rollup: DataFrame, settlements: DataFrame,
                     roles: DataFrame, params: RunParams) -> Ledger:
    """The whole run as one lazy plan (nothing written), given the order rollup; for reports and tests."""
    rows = ledger_rows(prior, new_docs, params.run_no)
    booked = booked_batches(rows, rollup, params.policy)
    docs = refreshed_documents(rows, rollup, roles)
    entries = merged_entries(prior, new_entries(docs, settlements, booked, params), touched_periods(booked, params))
    return Ledger(judged_documents(docs, entries), entries, params.run_no)


def reconcile_lazy(prior: Ledger, new_docs: DataFrame, lines: DataFrame, settlements: DataFrame,
                   roles: DataFrame, params: RunParams) -> Ledger:
    """``reconcile_rollup`` on order lines that weren't rolled up yet."""
    return reconcile_rollup(prior, new_docs, O.order_rollup(lines), settlements, roles, params)


def _batches_to_book(store: LedgerStore, run: str, prior: Ledger, rows: DataFrame, rollup: DataFrame,
                     policy: str) -> tuple[DataFrame, set[dt.date]]:
    """The batches a stored run books, and their periods.

    Under the sum policy a batch keeps the period with which a run first found it, and a period that comes up again is
    booked from all of its batches, those of earlier runs included.
    """
    spark = store.spark
    if policy != POLICY_SUM:
        # One row per settlement month.
        chosen = booked_batches(rows, rollup, policy).collect()
        booked = spark.createDataFrame(chosen, "bank_order_id bigint, settlement_period date")
        return F.broadcast(booked), {r.settlement_period for r in chosen}
    found = write_table(booked_batches(rows, rollup, policy), store.path("discovered", run))
    earlier = prior.batches if isinstance(prior, StoredLedger) else store.batches([])
    known = earlier.unionByName(write_table(found.join(earlier, "bank_order_id", "left_anti"), store.path(BATCHES, run)))
    periods = {r.settlement_period for r in known.join(found.select("bank_order_id"), "bank_order_id", "left_semi")
               .select("settlement_period").distinct().collect()}
    booked = J.broadcast_if_bounded(known.where(F.col("settlement_period").isin(list(periods))), MAX_BROADCAST_BATCHES)
    return booked, periods


def document_updates(prior: Ledger, rows: DataFrame, rollup: DataFrame, sums: DataFrame, roles: DataFrame,
                     touched: set[Period], params: RunParams) -> DataFrame:
    """Every document's new values and the entries that the run books for it.

    ``sums`` is the money per order, period and kind.  ``changed`` marks documents that are new or whose values moved,
    ``rejudged`` those whose total, verdict or status did.
    """
    none = F.lit(0).cast(X.MONEY)
    replaced = (prior.entries_of(touched).groupBy("doc_no").agg(F.sum("amount").alias("_replaced")))
    # The first rows are placed by doc_no already, so this join moves only the entries.
    docs = first_rows(rows).join(replaced, "doc_no", "left")
    per_order = sums.groupBy("order_id").agg(F.collect_list(F.struct("period", "kind", "amount")).alias("_money"))
    docs = refreshed_documents(docs, rollup, roles, per_order)
    points = F.when(F.col("report_month") == params.points_month, F.array(F.struct(
        X.points_period(params.points_month, params.as_of).alias("period"), F.lit(V.KIND_POINTS).alias("kind"),
        F.col("order_points").alias("amount"))))
    nothing = F.array().cast(ENTRIES_TYPE)
    entries = F.filter(F.concat(F.coalesce("_money", nothing), F.coalesce(points, nothing)), lambda e: F.coalesce(e["amount"], none) != 0)
    docs = docs.withColumn("booked", entries)
    total = F.aggregate("booked", (F.coalesce("stored.total_settled", none) - F.coalesce("_replaced", none)).cast("decimal(38,2)"),
                        lambda a, e: (a + e["amount"]).cast("decimal(38,2)"))
    docs = judged(docs.withColumn("total_settled", X.to_money(total)))

    def moved(*fields: str) -> F.Column:
        return (F.col("run_no") == params.run_no) | ~F.struct(*fields).eqNullSafe(F.struct(*[F.col(f"stored.{f}") for f in fields]))

    return (docs.withColumn("changed", moved("marketplace_amount", "order_status", "total_settled", "verdict"))
            .withColumn("rejudged", moved("order_status", "total_settled", "verdict"))
            .withColumn("version", F.when(F.col("changed"), params.run_no).otherwise(F.col("version"))))


def reconcile_run(store: LedgerStore, new_docs: DataFrame, lines: DataFrame | None,
                  settlements: DataFrame, roles: DataFrame, params: RunParams,
                  prior: Ledger | None = None, label: str = "",
                  rollup: DataFrame | None = None) -> Ledger:
    """Run once against the store's latest ledger and commit a new one.

    The rollup is written first, so the order lines are scanned once, and an executor loss repeats only the current
    stage.  A rollup that was already written (see ``operators.orders.window_rollups``) can be passed instead of the
    lines.  ``settlements`` may be raw typed rows or their per-(batch, order, kind) sums.
    """
    if prior is None:
        prior = store.latest_or_empty()
    run = store.new_run(params.run_no)
    rows = ledger_rows(prior, new_docs, params.run_no)
    if rollup is None:
        rollup = write_table(O.order_rollup(lines), store.path("rollups", run))
    booked, periods = _batches_to_book(store, run, prior, rows, rollup, params.policy)
    touched = {(period, kind) for period in periods for kind in (V.KIND_ACCRUAL, V.KIND_RETURN)}
    touched.add((params.as_of.replace(month=params.points_month, day=1), V.KIND_POINTS))
    updates = document_updates(prior, rows, rollup, S.order_period_sums(settlements, booked), roles, touched, params)
    # Now and then all documents are written, so that readers don't look for them in ever more runs.
    everything = not isinstance(prior, StoredLedger) or len(prior.commit.document_runs) >= MAX_DOCUMENT_RUNS
    updates = updates.withColumn("changed", F.lit(True)) if everything else updates.where(F.col("changed") | (F.size("booked") > 0))
    written = store.write_documents(run, updates)
    store.write_entries(run, written.select("doc_no", F.inline("booked")))
    return store.commit(params.run_no, run, label, prior, touched, everything,
                        new_batches=params.policy == POLICY_SUM)


@dataclass(frozen=True)
class PlannedRun:
    """One of several monthly runs that are computed together."""
    run: str
    label: str
    params: RunParams

    @property
    def points(self) -> Period:
        return self.params.as_of.replace(month=self.params.points_month, day=1), V.KIND_POINTS


def _batches_of_runs(store: LedgerStore, prior: Ledger, rows: DataFrame, first: DataFrame, rollups: DataFrame,
                     runs: Sequence[PlannedRun]) -> tuple[DataFrame, dict[int, set[dt.date]]]:
    """What ``_batches_to_book`` gives for each run: the batches with their ``at_run``, and the periods.

    A run looks at the documents stored before it and at all rows of its own export.
    """
    place = ["order_id", "run_no", "row_seq", B.ledger_position().alias("_pos")]
    seen = (first.select(*place, F.lit(True).alias("_stored"))
            .unionByName(rows.where(F.col("run_no") >= runs[0].params.run_no).select(*place, F.lit(False).alias("_stored")))
            .where(F.col("order_id").isNotNull()))
    named = (seen.join(rollups.where(F.col("bank_order_id").isNotNull())
                       .select("order_id", "at_run", "bank_order_id", "bank_order_date"), "order_id")
             .where(F.when(F.col("_stored"), F.col("run_no") < F.col("at_run")).otherwise(F.col("run_no") == F.col("at_run"))))
    found = B.first_named_batches(named, ["at_run"])
    columns = "at_run int, bank_order_id bigint, settlement_period date"
    if runs[0].params.policy != POLICY_SUM:
        # One row per run and settlement month.
        chosen = B.period_batch_choice(found, ["at_run"]).select("at_run", "bank_order_id", "settlement_period").collect()
        booked = F.broadcast(store.spark.createDataFrame(chosen, columns))
    else:
        found = write_table(found.select("at_run", "bank_order_id", "settlement_period"), store.path("discovered", runs[0].run))
        earlier = prior.batches if isinstance(prior, StoredLedger) else store.batches([])
        known = write_table(earlier.withColumn("since", F.lit(0)).unionByName(
            found.join(earlier, "bank_order_id", "left_anti").groupBy("bank_order_id")
            .agg(F.min_by("settlement_period", "at_run").alias("settlement_period"), F.min("at_run").alias("since"))),
            store.path("known", runs[0].run))
        ids = F.create_map(*[F.lit(x) for r in runs for x in (r.params.run_no, r.run)])
        store.write_batches(known.where("since > 0").withColumn("run", ids[F.col("since")]), [r.run for r in runs])
        # One row per run and settlement month.
        again = (found.select("at_run", "bank_order_id").join(known, "bank_order_id").select("at_run", "settlement_period").distinct())
        chosen = again.collect()
        booked = J.broadcast_if_bounded(
            known.join(F.broadcast(store.spark.createDataFrame(chosen, "at_run int, settlement_period date")), "settlement_period")
            .where("since <= at_run"), MAX_BROADCAST_BATCHES)
    periods: dict[int, set[dt.date]] = {r.params.run_no: set() for r in runs}
    for row in chosen:
        periods[row.at_run].add(row.settlement_period)
    return booked, periods


def _parts_in_turn(touched: Mapping[int, Collection[Period]]) -> list[tuple[int, dt.date, str, int | None]]:
    """Each run's periods and kinds, with the next of the runs that books the same again; run 0 stands for all before."""
    turns, following = [], {}
    for run_no in sorted(touched, reverse=True):
        for part in touched[run_no]:
            turns.append((run_no, *part, following.get(part)))
            following[part] = run_no
    return turns + [(0, *part, run_no) for part, run_no in following.items()]


def _steps(runs: Sequence[PlannedRun], whole: Sequence[int]) -> Column:
    """A document's values before and after each run that may have moved them, and what the run booked for it.

    ``_fetched`` holds what the runs fetched for its order, in turn, ``_entries`` all entries it ever had, each with the
    run that booked it (``at_run``) and the one that replaced it (``until``).  ``_opening`` is the total without these.
    """
    def values(of: Callable[[Column], Column]) -> list[Column]:
        def latest(field: str) -> Column:
            return F.try_element_at(F.filter("_fetched", lambda f: of(f["at_run"]) & f[field].isNotNull()), F.lit(-1))[field]

        held = F.aggregate("_entries", F.col("_opening"), lambda a, e: F.when(
            of(e["at_run"]) & ~F.coalesce(of(e["until"]), F.lit(False)), (a + e["amount"]).cast("decimal(38,2)")).otherwise(a))
        return [F.coalesce(latest("marketplace_amount"), "marketplace_amount").alias("amount"),
                F.coalesce(latest("order_status"), "order_status").alias("status"), X.to_money(held).alias("total")]

    def step(at: Column) -> Column:
        booked = F.transform(F.filter("_entries", lambda e: e["at_run"] == at), lambda e: F.struct(
            e["period"].alias("period"), e["kind"].alias("kind"), e["amount"].alias("amount")))
        return F.struct(at.alias("at_run"), F.struct(*values(lambda run: run < at)).alias("was"),
                        F.struct(*values(lambda run: run <= at)).alias("now"), booked.alias("booked"))

    first = F.lit(runs[0].params.run_no)
    moving = F.concat(F.array("run_no", "_managed_from", first, *[F.lit(run_no) for run_no in whole]), F.transform("_fetched", lambda f: f["at_run"]),
                      F.transform("_entries", lambda e: e["at_run"]), F.transform("_entries", lambda e: e["until"]))
    return F.transform(F.array_distinct(F.filter(moving, lambda at: at >= F.greatest("run_no", first))), step)


def reconcile_months(store: LedgerStore, new_docs: DataFrame, rollups: DataFrame, sums: DataFrame, roles: DataFrame,
                     runs: Sequence[PlannedRun], prior: Ledger) -> list[StoredLedger]:
    """What ``reconcile_run`` does for each of these runs in turn, in one pass over the documents.

    ``new_docs`` (typed ERP rows) and ``rollups`` (order rollups) say in ``at_run`` which run they belong to; ``sums`` is
    the money per batch, order and kind.  A document meets its order once, with all that any run fetched or booked for
    it, so the work doesn't grow with runs times documents.  Every run gets its own parts and its own commit.
    """
    numbers = [r.params.run_no for r in runs]
    rows = ledger_rows(prior, new_docs, F.col("at_run"))
    first = write_table(first_rows(rows), store.path("first_rows", runs[0].run))
    booked, periods = _batches_of_runs(store, prior, rows, first, rollups, runs)
    touched = {r.params.run_no: {(p, kind) for p in periods[r.params.run_no] for kind in (V.KIND_ACCRUAL, V.KIND_RETURN)} | {r.points}
               for r in runs}
    # Now and then all documents are written, so that readers don't look for them in ever more runs.
    whole, parts = [], len(prior.commit.document_runs) if isinstance(prior, StoredLedger) else MAX_DOCUMENT_RUNS
    for _ in runs:
        whole.append(parts >= MAX_DOCUMENT_RUNS)
        parts = 1 if whole[-1] else parts + 1

    turns = F.broadcast(store.spark.createDataFrame(_parts_in_turn(touched), "at_run int, period date, kind string, until int"))
    entry = F.struct("at_run", "until", "period", "kind", "amount")
    nothing = F.array().cast("array<struct<at_run: int, until: int, period: date, kind: string, amount: decimal(18,2)>>")
    docs = D.with_roles(first, roles)
    if isinstance(prior, StoredLedger):
        held = (prior.entries_of(set().union(*touched.values())).join(turns.where("at_run = 0"), ["period", "kind"])
                .groupBy("doc_no").agg(F.collect_list(entry).alias("_held")))
        docs = docs.join(held, "doc_no", "left")
    else:
        docs = docs.withColumn("_held", nothing)
    docs = J.spread_null_keys(docs.withColumn("_held", F.coalesce("_held", nothing)), "order_id")
    # Placed by order once, batch money too, though several runs may book it.
    wanted = sums.join(booked.select("bank_order_id"), "bank_order_id", "left_semi").repartition("order_id")
    per_order = [
        rollups.groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct("at_run", "marketplace_amount", "order_status", "points"))).alias("_fetched")),
        S.order_period_sums(wanted, booked, ["at_run"]).where("amount != 0").join(turns, ["at_run", "period", "kind"])
        .groupBy("order_id").agg(F.collect_list(entry).alias("_money")),
        D.with_roles(first, roles).where((F.col("role") == D.ROLE_MANAGER) & F.col("order_id").isNotNull())
        .groupBy("order_id").agg(F.min("run_no").alias("_managed_from"))]
    for side in per_order:
        # A spread key may equal an order's number, so what it meets is taken away again.
        found = side.columns[-1]
        docs = (docs.join(side.withColumnRenamed("order_id", J.JOIN_KEY), J.JOIN_KEY, "left")
                .withColumn(found, F.when(~F.col(J.KEY_IS_NULL), F.col(found))))

    following = {(run_no, *part): until for run_no, *part, until in _parts_in_turn(touched)}
    booking = F.create_map(*[x for r in runs for x in (F.lit(r.params.run_no), F.struct(
        F.lit(r.params.points_month).alias("month"), F.lit(r.points[0]).alias("period"),
        F.lit(following[r.params.run_no, *r.points]).cast("int").alias("until")))])
    # A document takes part from its first run on.
    docs = docs.withColumns({
        "_money": F.coalesce(F.filter("_money", lambda e: e["at_run"] >= F.col("run_no")), nothing),
        "_fetched": F.coalesce(F.filter("_fetched", lambda f: f["at_run"] >= F.col("run_no")), F.array().cast(
            "array<struct<at_run: int, marketplace_amount: decimal(18,2), order_status: string, points: decimal(18,2)>>")),
        "_opening": F.aggregate("_held", F.coalesce("total_settled", F.lit(0)).cast("decimal(38,2)"),
                                lambda a, e: (a - e["amount"]).cast("decimal(38,2)"))})
    points = F.transform(
        F.filter("_fetched", lambda f: (f["points"] != 0) & (booking[f["at_run"]]["month"] == F.col("report_month"))),
        lambda f: F.struct(f["at_run"].alias("at_run"), booking[f["at_run"]]["until"].alias("until"), booking[f["at_run"]]["period"].alias("period"),
                           F.lit(V.KIND_POINTS).alias("kind"), f["points"].alias("amount")))
    docs = docs.withColumn("_entries", F.concat("_held", "_money", points))
    complete = [r.params.run_no for r, all_docs in zip(runs, whole, strict=True) if all_docs]
    at = F.col("at_run")
    docs = docs.select("*", F.inline(_steps(runs, complete))).drop("_held", "_money", "_fetched", "_entries", "_opening")
    # The values before the run: as stored for the first one, else judged as they were then.
    earlier = judged(docs.withColumns({
        "marketplace_amount": F.col("was.amount"), "total_settled": F.when(at == numbers[0], F.col("total_settled")).otherwise(F.col("was.total")),
        "_stored": F.struct("order_status", "verdict"), "order_status": F.col("was.status"),
        "manager_docs": (F.col("_managed_from") < at).cast("int")}))
    values = ["marketplace_amount", "order_status", "total_settled", "verdict"]
    stored = at == numbers[0]
    before = F.struct("marketplace_amount", F.when(stored, F.col("_stored.order_status")).otherwise(F.col("order_status")).alias("order_status"),
                      "total_settled", F.when(stored, F.col("_stored.verdict")).otherwise(F.col("verdict")).alias("verdict"))
    now = judged(earlier.withColumn("stored", before).withColumns({
        "marketplace_amount": F.col("now.amount"), "total_settled": F.col("now.total"),
        "order_status": F.col("now.status"), "manager_docs": (F.col("_managed_from") <= at).cast("int")}))

    def moved(*fields: str) -> Column:
        return (F.col("run_no") == at) | ~F.struct(*fields).eqNullSafe(F.struct(*[F.col(f"stored.{f}") for f in fields]))

    updates = now.select(*[c for c in STATE_COLUMNS if c != "version"], at.alias("version"), "booked",
                         (at.isin(complete) | moved(*values)).alias("changed"), moved(*values[1:]).alias("rejudged"),
                         F.create_map(*[F.lit(x) for r in runs for x in (r.params.run_no, r.run)])[at].alias("run"))
    store.write_runs(updates.where(F.col("changed") | (F.size("booked") > 0)), [r.run for r in runs])
    ledgers: list[StoredLedger] = []
    for r, all_docs in zip(runs, whole, strict=True):
        ledgers.append(store.commit(r.params.run_no, r.run, r.label, ledgers[-1] if ledgers else prior, touched[r.params.run_no],
                                    all_docs, new_batches=r.params.policy == POLICY_SUM))
    return ledgers


def first_run(new_docs: DataFrame, lines: DataFrame, settlements: DataFrame, roles: DataFrame,
              params: RunParams) -> Ledger:
    """A first run on an empty ledger, as one lazy plan."""
    return reconcile_lazy(empty_ledger(new_docs.sparkSession), new_docs, lines, settlements,
                          roles, params)
