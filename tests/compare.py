"""Multiset comparison of Spark results with check SQL run in DuckDB."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import os

import duckdb

RAW_TABLES = (
    "shop_orders", "shop_customers", "order_items", "order_payments", "order_reviews",
    "shop_products", "category_names", "shop_sellers", "taxi_trips", "taxi_zones",
)


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, bool)):
        return float(value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__),
                  round(v, 6) if isinstance(v, float) else v if v is not None else 0)
                 for v in row)


def same_rows(left: list[tuple], right: list[tuple], rel_tol: float = 1e-9,
              abs_tol: float = 1e-9) -> tuple[bool, str]:
    """Compare two row lists as multisets, floats within a tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        if len(ra) != len(rb):
            return False, f"row {i}: widths differ"
        for va, vb in zip(ra, rb):
            if isinstance(va, float) and isinstance(vb, (float, int)) and not isinstance(vb, bool):
                if not math.isclose(va, float(vb), rel_tol=rel_tol, abs_tol=abs_tol):
                    return False, f"row {i}: {ra} vs {rb}"
            elif isinstance(vb, float) and isinstance(va, int) and not isinstance(va, bool):
                if not math.isclose(float(va), vb, rel_tol=rel_tol, abs_tol=abs_tol):
                    return False, f"row {i}: {ra} vs {rb}"
            elif va != vb:
                return False, f"row {i}: {ra} vs {rb}"
    return True, ""


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()
