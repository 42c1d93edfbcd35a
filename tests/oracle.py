"""Compare a Spark job's result with a SQL statement run by DuckDB.

Both sides are turned into sorted lists of normalised tuples, so row order,
decimal scale and timestamp representation do not matter; values must be
equal otherwise.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["erp_exports", "offer_transactions", "settlement_transactions", "report_manifest",
          "saved_report_cells", "author_roles"]


def data_dir(name: str) -> str:
    """Folder of one test-data set (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize() if v == v.to_integral_value() else v.normalize())
    if isinstance(v, float):
        return ("n", decimal.Decimal(repr(v)).normalize())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", decimal.Decimal(v).normalize())
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def _key(row):
    return tuple((x is None, x) for x in row)


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list:
    return normalise([tuple(r) for r in df.collect()])


def sql_rows(con, sql: str) -> list:
    return normalise(con.execute(sql).fetchall())


def assert_same(df, con, sql: str, max_report: int = 5) -> None:
    got, want = spark_rows(df), sql_rows(con, sql)
    if got == want:
        return
    got_set, want_set = set(got), set(want)
    extra = [r for r in got if r not in want_set][:max_report]
    missing = [r for r in want if r not in got_set][:max_report]
    raise AssertionError(f"{len(got)} rows vs {len(want)} expected\n"
                         f"only in Spark: {extra}\nonly in SQL: {missing}")
