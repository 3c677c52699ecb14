"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLE_NAMES = ("watchlist", "tracked_contracts", "lexicon", "raw_posts", "raw_prices",
               "search_responses", "quote_responses", "broker_records")


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, sql: str, root: str, rel_tol: float = 1e-7,
                     ordered: bool = False) -> int:
    """Assert that the Spark DataFrame and the SQL give the same rows (as a
    multiset unless ``ordered``), floats compared with a tolerance."""
    cols, expected = duckdb_rows(sql, root)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual = sorted(actual, key=lambda r: _key([_norm(v) for v in r]))
        expected = sorted(expected, key=lambda r: _key([_norm(v) for v in r]))
    for a, e in zip(actual, expected):
        for col, x, y in zip(cols, a, e):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (col, a, e)
                elif math.isnan(x) or math.isnan(y):
                    assert math.isnan(x) and math.isnan(y), (col, a, e)
                else:
                    assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), (col, a, e)
            else:
                assert _norm(x) == _norm(y), (col, a, e)
    return len(actual)
