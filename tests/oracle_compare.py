"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet folder."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = (
    "topic_manifest", "hospital_directory", "legacy_outcomes", "complication_scores", "infection_scores",
    "timely_care", "spending_scores", "readmission_program", "penalty_program",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            return round(v.replace(tzinfo=dt.timezone.utc).timestamp() * 1e6)
        return round(v.timestamp() * 1e6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def _close(x, y) -> bool:
    if len(x) != len(y):
        return False
    for a, b in zip(x, y):
        if isinstance(a, float) and isinstance(b, float):
            if not math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif a != b:
            return False
    return True


def compare(spark_df, con, sql: str, ordered: bool = False):
    """Assert equal columns and equal rows (as a multiset unless ``ordered``); floats to 1e-9 relative."""
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = [tuple(_norm(v, 12) for v in r) for r in rel.fetchall()]
    actual = [tuple(_norm(v, 12) for v in r) for r in spark_df.collect()]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    if not ordered:
        def sort_key(row):
            return _key(tuple(round(v, 4) if isinstance(v, float) else v for v in row))
        actual, expected = sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows from Spark, {len(expected)} from the SQL"
    mismatches = [(x, y) for x, y in zip(actual, expected) if not _close(x, y)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
