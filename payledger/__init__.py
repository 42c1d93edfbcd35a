"""payledger: marketplace settlement reconciliation on Spark.

For every order document in a seller's ERP, payledger decides whether the
marketplace paid what it billed.  It reads ERP exports, the marketplace's
order-line reports and the netting reports of each payout batch, books
accruals, returns and loyalty points by settlement month in a ledger that is
updated run after run, and gives each document a verdict.

Everything is a plain function from DataFrames (or Columns) to DataFrames,
so Catalyst sees one declarative plan per job.
"""

__version__ = "0.1.0"
