"""The ledger's storage: what each run changed, and a log that says which parts make up a ledger.

A run writes only what it changes: the documents whose values moved (``documents/run=<run>/``), and the entries of the
periods and kinds it booked (``entries/run=<run>/period=<month>/kind=<kind>/``).  Everything else stays where an
earlier run wrote it.  After all tables are written, the run appends one row to the commit log ``_commits`` that lists
the parts of the new ledger; Spark's job commit makes that append all-or-nothing.

Readers take the parts listed by the latest row, so they see either the previous complete ledger or the new one, never
a half-written run.  A run that stopped midway leaves parts that no row lists, and a restart writes them anew.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from payledger.operators.documents import keep_first
from payledger.session import is_missing_path

DOCUMENTS = "documents"
ENTRIES = "entries"
BATCHES = "batches"

# ``version`` is the run that last changed the document; ``run_no`` and ``row_seq`` are its place in the ledger.
DOC_SCHEMA = ("doc_no string, doc_ts timestamp_ntz, report_month int, order_id bigint, "
              "erp_amount decimal(18,2), marketplace_amount decimal(18,2), order_status string, "
              "total_settled decimal(18,2), verdict string, author string, comment string, "
              "run_no int, row_seq bigint, export_file string, version int")
ENTRY_SCHEMA = "doc_no string, period date, kind string, amount decimal(18,2)"
BATCH_SCHEMA = "bank_order_id bigint, settlement_period date"
# What a run writes for each document it looked at: its values, its new entries, and whether the values moved.
UPDATE_SCHEMA = (f"{DOC_SCHEMA}, booked array<struct<period: date, kind: string, amount: decimal(18,2)>>, "
                 "changed boolean, rejudged boolean")
COMMIT_SCHEMA = ("run_no int, run string, label string, committed_at timestamp, document_runs array<string>, "
                 "batch_runs array<string>, entry_parts array<struct<period: date, kind: string, run: string>>")

# After so many runs a document's newest version is looked for in too many places; the next run then writes all documents.
MAX_DOCUMENT_RUNS = 12

DOC_COLUMNS = ["doc_no", "doc_ts", "report_month", "order_id", "erp_amount", "marketplace_amount", "order_status",
               "total_settled", "verdict", "author"]
STATE_COLUMNS = [*DOC_COLUMNS, "comment", "run_no", "row_seq", "export_file", "version"]
ENTRY_COLUMNS = ["doc_no", "period", "kind", "amount"]

Period = tuple[dt.date, str]


@dataclass
class Ledger:
    """Ledger documents (one row per doc_no) and their booked entries."""
    docs: DataFrame
    entries: DataFrame
    run_no: int = 0

    @property
    def versions(self) -> DataFrame:
        """The documents, perhaps together with older versions of them."""
        return self.docs

    def entries_of(self, periods: Collection[Period]) -> DataFrame:
        return self.entries.where(is_booked_in(periods))


class StoredLedger(Ledger):
    """The ledger that a row of the commit log lists.  Its tables are looked up when they are first used."""

    def __init__(self, store: LedgerStore, commit: Row):
        self.store, self.commit, self.run_no = store, commit, commit.run_no

    @property
    def parts(self) -> dict[Period, str]:
        """The run that holds each period and kind."""
        return {(p.period, p.kind): p.run for p in self.commit.entry_parts}

    @cached_property
    def versions(self) -> DataFrame:
        return self.store.updates(self.commit.document_runs).where("changed").select(*STATE_COLUMNS)

    @cached_property
    def docs(self) -> DataFrame:
        newest_only = len(self.commit.document_runs) == 1
        return self.versions if newest_only else keep_first(self.versions, "doc_no", [F.desc("version")])

    @cached_property
    def entries(self) -> DataFrame:
        return self.entries_of(self.parts)

    def entries_of(self, periods: Collection[Period]) -> DataFrame:
        """Entries of these periods and kinds, read from nothing but their own folders."""
        by_run: dict[str, list[Period]] = {}
        for period, run in self.parts.items():
            if period in periods:
                by_run.setdefault(run, []).append(period)
        return self.store.entries(by_run)

    @cached_property
    def batches(self) -> DataFrame:
        """Payout batches that runs under the sum policy found, with the period each was first found for."""
        return self.store.batches(self.commit.batch_runs)


def empty_ledger(spark: SparkSession) -> Ledger:
    return Ledger(spark.createDataFrame([], DOC_SCHEMA), spark.createDataFrame([], ENTRY_SCHEMA))


def is_booked_in(periods: Collection[Period]) -> Column:
    """Whether an entry's period and kind are among the given ones; reaches the scan as a filter on folders."""
    return F.concat_ws("|", F.col("period").cast("string"), "kind").isin([f"{p.isoformat()}|{kind}" for p, kind in periods])


class LedgerStore:
    """The parts of all runs and their commit log under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commit_log(self) -> str:
        return f"{self.root}/_commits"

    def path(self, table: str, run: str) -> str:
        return f"{self.root}/{table}/run={run}"

    def commits(self) -> list[Row]:
        """All committed runs, newest first: a short list, one row per run."""
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).json(self.commit_log)
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return []
        return sorted(log.collect(), key=lambda c: (c.run_no, c.committed_at), reverse=True)

    def latest(self) -> StoredLedger | None:
        """The latest complete ledger, or None on a first run."""
        commits = self.commits()
        return StoredLedger(self, commits[0]) if commits else None

    def latest_or_empty(self) -> Ledger:
        return self.latest() or empty_ledger(self.spark)

    def before(self, label: str) -> Ledger:
        """The ledger a run with this label starts from.

        That is the latest one, unless the same run made it: a rerun starts
        where the first attempt did, so it comes to the same result.
        """
        other = next((c for c in self.commits() if c.label != label), None)
        return StoredLedger(self, other) if other else empty_ledger(self.spark)

    def before_month(self, month: dt.date) -> Ledger:
        """The ledger as the last run before ``month`` left it; runs that aren't named for a month come first."""
        earlier = next((c for c in self.commits() if c.label < month.isoformat() or not c.label[:1].isdigit()), None)
        return StoredLedger(self, earlier) if earlier else empty_ledger(self.spark)

    def updates(self, runs: Sequence[str]) -> DataFrame:
        """What the given runs wrote about documents."""
        return self.spark.read.schema(UPDATE_SCHEMA).parquet(*[self.path(DOCUMENTS, run) for run in runs])

    def rejudged(self, ledger: StoredLedger) -> DataFrame:
        """Documents that the run behind a stored ledger added, or whose total, verdict or status it changed."""
        return self.updates([ledger.commit.run]).where("rejudged").select(*STATE_COLUMNS)

    def entries(self, by_run: Mapping[str, Collection[Period]]) -> DataFrame:
        """Entries of the periods and kinds listed for each run."""
        if not by_run:
            return self.spark.createDataFrame([], ENTRY_SCHEMA)
        held = reduce(lambda a, b: a | b, [(F.col("run") == run) & is_booked_in(parts) for run, parts in by_run.items()])
        return (self.spark.read.schema(f"{ENTRY_SCHEMA}, run string").option("basePath", f"{self.root}/{ENTRIES}")
                .parquet(*[self.path(ENTRIES, run) for run in by_run]).where(held).select(*ENTRY_COLUMNS))

    def batches(self, runs: Sequence[str]) -> DataFrame:
        """Payout batches that the given runs registered."""
        if not runs:
            return self.spark.createDataFrame([], BATCH_SCHEMA)
        return self.spark.read.schema(BATCH_SCHEMA).parquet(*[self.path(BATCHES, run) for run in runs])

    def new_run(self, run_no: int) -> str:
        return f"{run_no:05d}-{uuid.uuid4().hex[:12]}"

    def write_documents(self, run: str, updates: DataFrame) -> DataFrame:
        return write_table(updates.select(*STATE_COLUMNS, "booked", "changed", "rejudged"), self.path(DOCUMENTS, run))

    def write_entries(self, run: str, entries: DataFrame) -> None:
        """Write a run's entries, one folder per period and kind; large ones are split by their measured size."""
        (entries.select(*ENTRY_COLUMNS).hint("rebalance", "period", "kind")
         .write.mode("errorifexists").partitionBy("period", "kind").parquet(self.path(ENTRIES, run)))

    def write_runs(self, updates: DataFrame, runs: Sequence[str]) -> None:
        """Write the documents and entries of several runs at once; ``updates`` has a column ``run``."""
        (updates.select(*STATE_COLUMNS, "booked", "changed", "rejudged", "run")
         .write.mode("append").partitionBy("run").parquet(f"{self.root}/{DOCUMENTS}"))
        written = (self.spark.read.schema(f"{UPDATE_SCHEMA}, run string").parquet(f"{self.root}/{DOCUMENTS}")
                   .where(F.col("run").isin(list(runs))))
        (written.select("run", "doc_no", F.inline("booked")).hint("rebalance", "run", "period", "kind")
         .write.mode("append").partitionBy("run", "period", "kind").parquet(f"{self.root}/{ENTRIES}"))
        # A run that changed or booked nothing has folders too.
        books = {r.run: r.books for r in written.groupBy("run").agg(F.max(F.size("booked") > 0).alias("books")).collect()}
        for run in runs:
            if run not in books:
                self.write_documents(run, self.spark.createDataFrame([], UPDATE_SCHEMA))
            if not books.get(run):
                self.write_entries(run, self.spark.createDataFrame([], ENTRY_SCHEMA))

    def write_batches(self, batches: DataFrame, runs: Sequence[str]) -> None:
        """Register the payout batches that several runs found first; ``batches`` has a column ``run``."""
        for run in runs:
            write_table(batches.where(F.col("run") == run).select("bank_order_id", "settlement_period"), self.path(BATCHES, run))

    def commit(self, run_no: int, run: str, label: str, prior: Ledger, touched: Collection[Period],
               all_documents: bool = False, new_batches: bool = False) -> StoredLedger:
        """Make a run's parts the latest ledger, together with those of ``prior`` that it didn't replace.

        Call only after all of the run's tables are written.
        """
        stored = isinstance(prior, StoredLedger)
        parts = (prior.parts if stored else {}) | dict.fromkeys(touched, run)
        earlier = list(prior.commit.document_runs) if stored and not all_documents else []
        batch_runs = [*(prior.commit.batch_runs if stored else []), *([run] if new_batches else [])]
        row = Row(run_no=run_no, run=run, label=label, committed_at=dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                  document_runs=[*earlier, run], batch_runs=batch_runs,
                  entry_parts=[Row(period=period, kind=kind, run=owner) for (period, kind), owner in sorted(parts.items())])
        line = json.dumps(row.asDict(recursive=True), default=lambda day: day.isoformat())
        self.spark.range(1, numPartitions=1).select(F.lit(line).alias("value")).write.mode("append").text(self.commit_log)
        return StoredLedger(self, row)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a new folder and return a reader of what was written."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
