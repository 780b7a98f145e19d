"""Keys, joinable columns and missing arrivals, against plain calculations on the same rows."""

import datetime as dt
import os
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.delivery import DROP, write_delivery
from vitalstar.functions.text import SCAN_NULL_TOKENS
from vitalstar.operators.column_roles import smallest_keys
from vitalstar.plans import queries
from vitalstar.plans.queries import RAW_EXTRACTS
from vitalstar.streaming import alerts


def text_rows(spark, folder, table):
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    names = sorted(f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType))
    return names, [tuple(r) for r in df.select(*names).distinct().collect()]


def cleaned(value):
    return None if value is None or value in SCAN_NULL_TOKENS else value.strip() or None


def plain_keys(names, rows, most=3):
    columns = [[cleaned(r[k]) for r in rows] for k in range(len(names))]
    for size in range(1, most + 1):
        found = [s for s in combinations(range(len(names)), size) if len(set(zip(*[columns[k] for k in s], strict=True))) == len(rows)]
        if found:
            return sorted(tuple(names[k] for k in s) for s in found)
    return []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_keys_and_joinable_columns_of_a_delivery(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    tables = {t: text_rows(spark, folder, t) for t in RAW_EXTRACTS}
    want = {(t, ", ".join(k), len(k)) for t, (names, rows) in tables.items() for k in plain_keys(names, rows)}
    assert {tuple(r) for r in queries.extract_keys(spark, folder).collect()} == want
    values = {(t, n): {v for r in rows if (v := (cleaned(r[k]) or "").upper().lstrip("0"))} for t, (names, rows) in tables.items() for k, n in enumerate(names)}
    want = {(*a, *b, len(values[a]), len(values[a] & values[b])) for a in values for b in values
            if a[0] != b[0] and values[a] and len(values[a] & values[b]) >= 0.8 * len(values[a])}
    assert {tuple(r)[:6] for r in queries.joinable_columns(spark, folder).collect()} == want and want


def test_keys_with_nulls_and_blanks(spark, tmp_path):
    made = {"pair": [("1", "a", None), ("1", "b", None), ("2", "a", "x"), ("2", "b", "N/A"), ("2", "b", "N/A")],
            "none": [("1", "a", " "), ("1 ", "a", None)], "empty": [], "one": [("1", None, None)]}
    for name, rows in made.items():
        df = spark.createDataFrame(rows, "p string, q string, r string")
        assert smallest_keys(df, str(tmp_path / name)) == plain_keys(["p", "q", "r"], sorted(set(rows), key=str))


def test_keys_when_rows_repeat_and_hashes_collide(spark, tmp_path, monkeypatch):
    rows = [("1", "a", "x"), ("1", "b", "x"), ("2", "a", "x"), ("2", "b", "x"), ("2", "b", "x")]
    df, want = spark.createDataFrame(rows, "p string, q string, r string"), plain_keys(["p", "q", "r"], sorted(set(rows)))
    assert smallest_keys(df, str(tmp_path / "plain")) == want
    assert spark.read.parquet(str(tmp_path / "plain")).count() == len(rows)  # copies stay, so no shuffle was needed to find them
    real = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *c: real(*c) if len(c) == 6 else F.lit("same"))
    assert smallest_keys(df, str(tmp_path / "colliding")) == want


def arrivals(spark, folder):
    """First arrivals by facility and extract, and the last arrival of all, row by row."""
    first, last = defaultdict(dict), []
    for t in RAW_EXTRACTS[2:]:
        for r in spark.read.parquet(f"{folder}/{t}.parquet").select("facility_id", "received_at").collect():
            last.append(r.received_at)
            f = cleaned(r.facility_id)
            if f:
                f = f.rjust(6, "0")
                first[f][t] = min(r.received_at, first[f].get(t, r.received_at))
    return first, max(last, default=None)


def plain_alerts(spark, folder):
    first, last = arrivals(spark, folder)
    due = {f: min(seen.values()) + dt.timedelta(hours=24) for f, seen in first.items()}
    return {(f, t, due[f]) for f, seen in first.items() if due[f] <= last for t in RAW_EXTRACTS[2:] if t not in seen or seen[t] > due[f]}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alerts_of_a_delivery(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = [tuple(r) for r in queries.missing_extract_alerts(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_alerts(spark, folder)


def test_alerts_after_a_restart(spark, tmp_path):
    # Made-up arrivals, in hours after the drop: some exactly at the deadline, some after it.
    def delivery(name, hours):
        return write_delivery(spark, {t: [{"facility_id": f, "received_at": DROP + dt.timedelta(hours=h)} for f, h in rows] for t, rows in hours.items()},
                              str(tmp_path / name))
    one = {"timely_care": [("1", 30), ("2", 2), (None, 60)], "spending_scores": [("1", 40), ("3", 50)]}
    two = {"timely_care": [("1", 1), ("1", 1), ("3", 49)], "infection_scores": [("1", 25), ("2", 27)]}
    whole = delivery("whole", {t: one.get(t, []) + two.get(t, []) for t in {*one, *two}})
    landing = queries._landing(spark, delivery("landing", one))
    parts = delivery("later", two)
    tables = [s.spec.source_table for s in landing]
    out = str(tmp_path / "out")
    # Each extract is a folder that files are added to.
    landing = [type(s)(s.spec, str(tmp_path / "in" / s.spec.source_table), s.schema) for s in landing]
    for source in (str(tmp_path / "landing"), parts):
        for s in landing:
            spark.read.parquet(f"{source}/{s.spec.source_table}.parquet").write.mode("append").parquet(s.path)
        for _ in range(2):
            alerts.track_arrivals(spark, landing, f"{out}/result", f"{out}/checkpoint")
    got = [tuple(r) for r in alerts.missing_extract_alerts(spark, f"{out}/result", tables).collect()]
    assert sorted(got) == sorted(plain_alerts(spark, whole)) and got
