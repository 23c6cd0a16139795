"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("market_tickets", "ticket_files", "carrier_profiles", "metro_areas")


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(_norm(x) for x in list(v))
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-7, abs_tol: float = 1e-9):
    """Equal as bags of rows, with relative tolerance on floating values."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    float_cols = [
        i for i, c in enumerate(actual.columns)
        if actual[c].dtype.kind == "f" or expected[c].dtype.kind == "f"
    ]
    exact_cols = [i for i in range(len(actual.columns)) if i not in float_cols]

    def rows(df):
        out = []
        for r in df.itertuples(index=False, name=None):
            out.append(tuple(_norm(v) for v in r))
        return out

    a_rows = rows(actual)
    e_rows = rows(expected)

    def key(r):
        return _sort_key([r[i] for i in exact_cols]) + _sort_key([r[i] for i in float_cols])

    a_rows.sort(key=key)
    e_rows.sort(key=key)
    for ra, re in zip(a_rows, e_rows):
        for i, (x, y) in enumerate(zip(ra, re)):
            if x is None or y is None:
                assert x is None and y is None, f"column {actual.columns[i]}: {x!r} vs {y!r} in {ra} / {re}"
            elif i in float_cols:
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (
                    f"column {actual.columns[i]}: {x!r} vs {y!r} in {ra} / {re}"
                )
            else:
                assert x == y, f"column {actual.columns[i]}: {x!r} vs {y!r}"
