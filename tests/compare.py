"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("sensor_log", "risk_readings", "air_history", "air_payloads", "hospitals", "smoke_free_zones",
          "parks", "layer_scores", "unit_registry", "disease_report", "population_report", "safety_annual")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist(), digits)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records: list[dict], columns: list[str], digits: int) -> Counter:
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in records)


def compare(spark_df, expected: pd.DataFrame, digits: int = 6) -> list[str]:
    """Problems found (empty when the results agree)."""
    problems = []
    got_cols = spark_df.columns
    exp_cols = list(expected.columns)
    if got_cols != exp_cols:
        problems.append(f"columns differ: {got_cols} vs {exp_cols}")
        return problems
    got = [r.asDict(recursive=True) for r in spark_df.collect()]
    exp = expected.astype(object).where(expected.notna(), None).to_dict("records")
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} vs {len(exp)}")
    g, e = rows_of(got, got_cols, digits), rows_of(exp, exp_cols, digits)
    if g != e:
        missing, extra = _match_close(list((e - g).elements()), list((g - e).elements()))
        if missing or extra:
            problems.append(f"{len(missing)} expected rows missing, e.g. {missing[:2]}; "
                            f"{len(extra)} unexpected, e.g. {extra[:2]}")
    return problems


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-5)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _match_close(missing: list, extra: list) -> tuple[list, list]:
    """Pair rows that differ only by floating-point noise (rounding boundaries, summation order)."""
    left = list(extra)
    unmatched = []
    for row in missing:
        for i, cand in enumerate(left):
            if _close(row, cand):
                del left[i]
                break
        else:
            unmatched.append(row)
    return unmatched, left
