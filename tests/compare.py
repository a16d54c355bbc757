"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "qb_game_logs", "rb_game_logs", "wr_game_logs", "players", "teams", "stat_corrections", "team_spells",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (str(type(x)), x)) for x in row)


def rows_equal(left: list[tuple], right: list[tuple], rel: float = 1e-6, abs_tol: float = 1e-9) -> tuple[bool, str]:
    a = sorted((tuple(norm(x) for x in r) for r in left), key=_key)
    b = sorted((tuple(norm(x) for x in r) for r in right), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return False, f"width differs at row {i}"
        for u, w in zip(x, y):
            if isinstance(u, float) or isinstance(w, float):
                if u is None or w is None or not math.isclose(float(u), float(w), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"row {i} differs: {x} vs {y}"
            elif u != w:
                return False, f"row {i} differs: {x} vs {y}"
    return True, ""
