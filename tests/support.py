"""Helpers shared by the tests: table folders, DuckDB over the same tables, row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("telemetry_messages", "raw_events", "anomaly_events", "player_features_daily", "review_verdicts", "case_flags")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "NaN")
        return ("f", v)
    if isinstance(v, int):
        return ("n", v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):  # Decimal
        return _norm(float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("y", bytes(v))
    return ("s", v) if v is not None else ("null", None)


def _is_num(x) -> bool:
    return x[0] == "f" and isinstance(x[1], float)


def _exact_part(row: tuple) -> tuple:
    # Whole-valued doubles compare with integers, so counts typed either way agree.
    out = []
    for x in row:
        if _is_num(x) and x[1].is_integer() and abs(x[1]) < 2**53:
            out.append(("n", int(x[1])))
        elif _is_num(x):
            out.append(("f*",))
        else:
            out.append(x)
    return tuple(out)


def _floats(row: tuple) -> tuple:
    return tuple(x[1] for x in row if _is_num(x) and not (x[1].is_integer() and abs(x[1]) < 2**53))


def _close(a: tuple, b: tuple, rel: float) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-12) for x, y in zip(a, b))


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def assert_same_rows(actual, expected, ordered: bool = False, rel: float = 1e-9) -> None:
    """Rows equal as lists (``ordered``) or multisets; doubles within ``rel`` relative tolerance."""
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"{len(a)} vs {len(e)} rows"
    if ordered:
        for x, y in zip(a, e):
            assert _exact_part(x) == _exact_part(y) and _close(_floats(x), _floats(y), rel), f"{x}\n{y}"
        return
    groups_a: dict = {}
    groups_e: dict = {}
    for row in a:
        groups_a.setdefault(_exact_part(row), []).append(_floats(row))
    for row in e:
        groups_e.setdefault(_exact_part(row), []).append(_floats(row))
    missing = [k for k in groups_e if k not in groups_a][:5]
    extra = [k for k in groups_a if k not in groups_e][:5]
    assert not missing and not extra, f"missing={missing}\nextra={extra}"
    for key, fa in groups_a.items():
        fe = groups_e[key]
        assert len(fa) == len(fe), f"{key}: {len(fa)} vs {len(fe)}"
        for x, y in zip(sorted(fa), sorted(fe)):
            assert _close(x, y, rel), f"{key}: {x} vs {y}"
