"""Every job with reference SQL returns the same rows as DuckDB running that SQL over
the same raw tables: on the smallest sample and on the sample with odd rows."""

import datetime
import decimal
import os

import duckdb
import pytest

from retail_layers.jobs import JOBS
from retail_layers.plans.reference_sql import ORACLE_SQL
from retail_layers.sources.tables import RAW_SOURCES

CHECKED = sorted(set(ORACLE_SQL) & set(JOBS))


def _norm(value):
    if isinstance(value, (dict, tuple)):  # a struct in DuckDB, in Spark
        return tuple(_norm(x) for x in (value.values() if isinstance(value, dict) else value))
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def _order(value):
    if isinstance(value, tuple):
        return False, "tuple", tuple(map(_order, value))
    return value is None, str(type(value)), 0 if value is None else value


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_order)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} sample")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for spec in RAW_SOURCES:
        con.execute(f"CREATE VIEW {spec.name} AS SELECT * FROM read_parquet('{path}/{spec.name}.parquet')")
    return path, con


def test_every_reference_sql_names_a_job():
    assert set(ORACLE_SQL) <= set(JOBS)
    assert len(CHECKED) >= 55


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, sample, name):
    path, con = sample
    got = _sorted(JOBS[name](spark, path).collect())
    want = _sorted(con.execute(ORACLE_SQL[name]).fetchall())
    assert len(got) == len(want)
    assert got == want
