"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "featurekiln" / "operators" / "sql"
TABLES = ("raw_events", "event_messages", "offline_features", "online_features", "online_writes", "lookup_requests")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        ts = value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
        return ts.isoformat()
    if isinstance(value, np.generic):
        return _norm(value.item())
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if value is pd.NaT:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "isoformat"):
        return pd.Timestamp(value).isoformat()
    return value


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for record in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in record))
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    columns = df.columns
    records = []
    for row in df.collect():
        records.append(tuple(_norm(_spark_value(row[c])) for c in columns))
    return columns, sorted(records, key=repr)


def _spark_value(v):
    if hasattr(v, "asDict"):
        return tuple(_spark_value(x) for x in v)
    if isinstance(v, list):
        return [_spark_value(x) for x in v]
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo"):
        return pd.Timestamp(v)
    return v


def compare(df, folder: str, name: str) -> list[str]:
    """Problems found; empty when the results agree."""
    columns, got = spark_rows(df)
    expected_pdf = duckdb_result(folder, reference_sql(name))
    problems = []
    if list(expected_pdf.columns) != columns:
        problems.append(f"columns differ: spark {columns} vs reference {list(expected_pdf.columns)}")
        return problems
    expected = rows_of(expected_pdf, columns)
    if len(got) != len(expected):
        problems.append(f"row counts differ: spark {len(got)} vs reference {len(expected)}")
    got_set, expected_set = set(got), set(expected)
    missing = [r for r in expected if r not in got_set]
    extra = [r for r in got if r not in expected_set]
    if missing or extra:
        problems.append(f"{len(missing)} reference rows missing, {len(extra)} extra; e.g. missing {missing[:2]} extra {extra[:2]}")
    return problems
