"""Every job with a DuckDB statement returns the same rows as the statement, over the smallest tables."""

import datetime as dt
import decimal

import duckdb
import pytest

from cinestar import jobs, duckdb_sql

TABLES = ["movies", "ratings", "report_requests", "report_cursor"]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/sf0.001/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(duckdb_sql.statements()))
def test_job_matches_statement(spark, duck, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    res = duck.execute(duckdb_sql.statements()[name])
    assert df.columns == [d[0] for d in res.description]
    assert _rows(df.collect()) == _rows(res.fetchall())
