"""Comparison helpers: Spark results against DuckDB or literal rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

LANDED = ("rating_lines", "incoming_rating_lines", "movie_lines", "user_lines")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in LANDED:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def lines_view(con, name: str, lines: list[str]) -> None:
    con.execute(f"CREATE TABLE {name} (file_name VARCHAR, line_no BIGINT, line VARCHAR)")
    con.executemany(f"INSERT INTO {name} VALUES (?, ?, ?)", [("f", i + 1, l) for i, l in enumerate(lines)])


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_rows(actual: list[tuple], expected: list[tuple], rel_tol: float = 1e-9) -> bool:
    """Unordered comparison with a tolerance on floats."""
    if len(actual) != len(expected):
        return False
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_):
            return False
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                if not math.isclose(x, float(y), rel_tol=rel_tol, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    actual = spark_rows(df)
    if not same_rows(actual, expected):
        a, e = set(map(tuple, actual)), set(map(tuple, expected))
        raise AssertionError(
            f"rows differ: {len(actual)} vs {len(expected)}; only spark: {list(a - e)[:5]}; only sql: {list(e - a)[:5]}"
        )
