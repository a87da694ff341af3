"""Shared fixtures: one local session, the table folders, and a DuckDB check."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from cohortcast.session import local_session

TABLES = ("play_log", "song_meta_lines", "notify_artists", "notify_clicks", "notify_sends",
          "embeddings")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = local_session("cohortcast-tests", cores="*", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9) if abs(value) < 1e6 else float(f"{value:.12g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def assert_matches_sql(df, folder: str, sql: str, ordered: bool = False) -> None:
    """The DataFrame equals the DuckDB statement as a bag (or list) of rows,
    with the same column names, floating values compared to 9 places."""
    columns, expected = duckdb_rows(folder, sql)
    assert df.columns == columns, (df.columns, columns)
    actual = df.collect()
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in actual] == \
               [tuple(_norm(v) for v in r) for r in expected]
    else:
        got, want = normalized(actual), normalized(expected)
        missing, extra = want - got, got - want
        assert not missing and not extra, (
            f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}")
