"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["party_feed", "account_feed", "account_holders", "postings", "balances", "loan_events", "offers",
          "branches", "branch_successors", "code_map", "fx_rates"]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("n", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        return ("n", f"{v:.9g}")
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    return ("s", str(v))


def canonical(rows) -> list:
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def diff_rows(spark_rows, duck_rows, limit: int = 5) -> str:
    a = canonical(spark_rows)
    b = canonical(duck_rows)
    if a == b:
        return ""
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return (f"spark rows={len(a)} duckdb rows={len(b)}\n only in spark: {only_a}\n only in duckdb: {only_b}")


def check_against_sql(df, base_dir: str, sql: str) -> None:
    """Fail unless the result has exactly the rows, and the columns in the order, of a DuckDB query."""
    columns, expected = duckdb_rows(base_dir, sql)
    assert df.columns == columns
    problem = diff_rows([tuple(r) for r in df.collect()], expected)
    assert not problem, problem
