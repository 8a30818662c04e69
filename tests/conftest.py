"""Shared fixtures: one local Spark session and DuckDB views over the sample tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import pytest

from spendspark.session import build_session

LEDGER_TABLES = (
    "users", "expenses", "budgets", "raw_expenses", "expense_edits", "expense_deletes",
    "budget_commands", "budget_adjustments", "registrations", "profile_updates", "login_attempts", "login_bursts",
)


def data_root(scale: str) -> str:
    """Folder of one sample scale (``sf0.001``, ``sf0.01``, ``odd``, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4)
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        import tempfile
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spendspark-ckpt-"))
    yield s


def duck(scale: str):
    """A DuckDB connection with one view per ledger table of ``scale``."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    root = data_root(scale)
    for t in LEDGER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=repr)


def assert_same(df, con, sql):
    cols = df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duck(con, sql, cols)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:5]
