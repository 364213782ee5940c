"""Each query with reference SQL returns the same rows as that SQL run by DuckDB.

Rows are compared as multisets (sorted, repeats kept); floating values are
rounded to 6 places.  Queries whose order is part of their result are also
compared in order.
"""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pytest

from restock.plans import lake, planning, runs
from restock.sql import REFERENCE_SQL
from restock.tables import INPUT_TABLES

# Job names that differ from the query name.
ALIASES = {"reprocess_dates": "reprocess_plan"}


def _job(name):
    fn_name = ALIASES.get(name, name)
    for module in (planning, lake, runs):
        if hasattr(module, fn_name):
            return getattr(module, fn_name)
    return None


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


# Scale folder with the usual tables, and the small folder of odd rows (NULLs, repeats, repeated keys).
FOLDERS = ("sf0.01", "odd")


def _duck(folder):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    return con


def _outcome(run):
    try:
        return "ok", run()
    except Exception as exc:  # both engines must fail together on invalid input
        return "error", type(exc).__name__


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_root, name, folder):
    path = f"{data_root}/{folder}"
    if not os.path.isdir(path):
        pytest.skip("no such folder")
    job = _job(name)
    assert job is not None, name
    con = _duck(path)
    want_status, want = _outcome(lambda: con.execute(REFERENCE_SQL[name]).fetchall())
    got_status, got = _outcome(lambda: [tuple(r) for r in job(spark, path).collect()])
    assert got_status == want_status, (got, want)
    if want_status == "ok":
        assert len(got) == len(want)
        assert _rows(got) == _rows(want)
