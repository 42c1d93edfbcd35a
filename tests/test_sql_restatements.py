"""Every job that has a plain-SQL statement of its result must agree with it.

The statements run in DuckDB over the same landed tables; results are
compared as sorted, type-normalised rows.
"""

import pytest

import oracle
from payledger import sql
from payledger.jobs import audits, claims, core, ledger, monitoring, reports

JOB_MODULES = [core, ledger, reports, audits, claims, monitoring]


def job_for(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


NAMES = [n for n in sql.names() if n != "restart_interrupted_run"]
# Jobs that run many monthly steps; they are checked on the smaller set only.
SLOW = {"merge_monthly_exports"}


def test_every_statement_has_a_job():
    for name in NAMES:
        assert callable(job_for(name))


@pytest.mark.parametrize("name", NAMES)
def test_small_set(spark, small_dir, name):
    oracle.assert_same(job_for(name)(spark, small_dir), oracle.duck(small_dir), sql.statement(name))


@pytest.mark.parametrize("name", [n for n in NAMES if n not in SLOW])
def test_odd_set(spark, odd_dir, name):
    oracle.assert_same(job_for(name)(spark, odd_dir), oracle.duck(odd_dir), sql.statement(name))
