"""Names, measures and deliveries compared with each other, against plain calculations on the same rows."""

import math
import os
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import regex

from tests.delivery import DROP, write_delivery
from vitalstar.operators.correlations import measure_correlations
from vitalstar.operators.similar_names import best_matches
from vitalstar.plans import load, queries, quarantine
from vitalstar.plans.analyses import measure_outliers
from vitalstar.plans.model import LoadedModel, RawExtracts, StarModel


def plain_successors(rows):
    """The definition, pair by pair. ``rows`` are (id, name, block, side)."""
    words = {r[0]: {w.upper() for w in regex.findall(r"[\p{L}\p{Nd}]+", r[1])} for r in rows}
    found = defaultdict(int)
    for ws in words.values():
        for w in ws:
            found[w] += 1

    def weight(ws):
        return math.fsum(math.log(len(rows) / found[w]) for w in ws)
    out = {}
    for a in (r for r in rows if r[3] == 0):
        for b in (r for r in rows if r[3] == 1 and r[2] == a[2]):
            either = weight(words[a[0]] | words[b[0]])
            similarity = round(weight(words[a[0]] & words[b[0]]) / either, 6) if either else 0
            if similarity and (a[0] not in out or (-similarity, b[0]) < (-out[a[0]][1], out[a[0]][0])):
                out[a[0]] = (b[0], similarity)
    return out


def test_best_matches_equal_plain_search(spark):
    rng = np.random.default_rng(8)
    vocabulary = ["HOSPITAL", "MEDICAL", "CENTER", "Saint", "ÉLISE", "of", "the", *(f"PLACE{k}" for k in range(25))]
    chance = np.array([8, 5, 5, 3, 2, 2, 2] + [1] * 25) / 52

    def name():
        return " - ".join(rng.choice(vocabulary, rng.integers(1, 6), p=chance))
    rows = [(f"{k:04d}", name(), str(rng.choice(["AA", "AA", "BB", "CC"])), int(rng.integers(0, 3))) for k in range(600)]
    rows += [("x1", "", "AA", 0), ("x2", "-- / --", "AA", 1), ("x3", "PLACE1 " * 90, "AA", 0), ("x4", "ONLY HERE", "ZZ", 0)]
    got = {r.id: (r.match_id, r.similarity) for r in best_matches(spark.createDataFrame(rows, "id string, name string, block string, side int")).collect()}
    assert got == plain_successors(rows)


def test_successors_of_a_delivery(spark, sf001):
    hospitals = StarModel.from_folder(spark, sf001).hospital_dimension.where("facility_id is not null and hospital_name is not null and state is not null").collect()
    side = {(1, 0): 0, (0, 1): 1}
    rows = [(r.facility_id, r.hospital_name, r.state, side.get((r.in_2011_data, r.in_2026_data), 2)) for r in hospitals]
    got = {r.facility_id: (r.successor_id, r.similarity) for r in queries.successor_candidates(spark, sf001).collect()}
    assert got == plain_successors(rows) and got


def plain_correlations(facts):
    values = defaultdict(dict)
    for r in facts:
        if None not in (r.facility_id, r.measure_id, r.value):
            values[r.measure_id][r.facility_id] = max(r.value, values[r.measure_id].get(r.facility_id, -math.inf))
    out = {}
    for a, b in combinations(sorted(values), 2):
        shared = sorted(values[a].keys() & values[b].keys())
        if len(shared) > 1:
            x, y = (np.array([values[m][f] for f in shared]) for m in (a, b))
            flat = (x == x[0]).all() or (y == y[0]).all()
            out[a, b] = (len(shared), None if flat else float(np.corrcoef(x, y)[0, 1]))
    return out


def assert_correlations(rows, want):
    got = {(r.measure_a, r.measure_b): (r.facilities, r.correlation) for r in rows}
    assert {k: (n, c is None) for k, (n, c) in got.items()} == {k: (n, c is None) for k, (n, c) in want.items()}
    assert all(c is None or abs(c - want[k][1]) < 2e-6 for k, (n, c) in got.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_correlations_match_plain_ones(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_correlations(queries.measure_correlations(spark, folder).collect(), plain_correlations(StarModel.from_folder(spark, folder).fact_table.collect()))


def test_correlations_ignore_offsets_and_see_flat_pairs(spark):
    rng = np.random.default_rng(9)
    x = rng.integers(0, 9, (40, 3)).astype(float)
    x[:8, 2] = 3
    # C is flat wherever D is reported, but not elsewhere.
    rows = [(f"f{k}", m, float(v)) for k in range(40) for m, v in zip("ABC", x[k], strict=True)]
    rows += [(f"f{k}", "D", float(k)) for k in range(40) if x[k, 2] == 3] + [("f1", None, 1.0), (None, "A", 2.0), ("f2", "E", None), ("f3", "F", 1.0)]
    facts = spark.createDataFrame(rows, "facility_id string, measure_id string, value double")
    want = plain_correlations(facts.collect())
    assert want["C", "D"][1] is None and want["A", "D"][1] is not None
    assert_correlations(measure_correlations(facts).collect(), want)
    assert_correlations(measure_correlations(facts.selectExpr("facility_id", "measure_id", "value + 1e6 value")).collect(), want)
    assert measure_correlations(facts.limit(0)).count() == 0


def plain_outliers(facts, limit):
    values, out = defaultdict(list), {}
    for r in facts:
        if None not in (r.facility_id, r.measure_id, r.value):
            values[r.measure_id].append((r.facility_id, r.value))
    for m, found in values.items():
        median = float(np.median([v for _, v in found]))
        spread = float(np.median([abs(v - median) for _, v in found]))
        for f, v in found:
            deviation = round((v - median) / spread, 6) if spread else None
            if v != median if deviation is None else abs(deviation) > limit:
                out[f, m, v] = (median, spread, deviation)
    return out


def test_outliers_match_sorted_calculation(spark, sf0001):
    rng = np.random.default_rng(10)
    # One measure with most facts and many ties, a flat one with a single other value, and small ones.
    rows = [(f"f{k}", "HOT", float(v)) for k, v in enumerate(np.rint(rng.standard_t(2, 5000) * 2))]
    rows += [(f"f{k}", "FLAT", 1.0 + (k == 3)) for k in range(9)] + [("f1", "ONE", 5.0), ("f1", "TWO", 1.0), ("f2", "TWO", 4.0), (None, "TWO", 99.0), ("f4", "TWO", None)]
    made = spark.createDataFrame([(f, m, 2026, v) for f, m, v in rows], "facility_id string, measure_id string, file_year int, value double")
    for model, limit in ((LoadedModel({"hospital_measures": made}), 2.5), (LoadedModel({"hospital_measures": made}), 0.5), (StarModel.from_folder(spark, sf0001), 2.5)):
        want = plain_outliers(model.fact_table.collect(), limit)
        got = {(r.facility_id, r.measure_id, r.value): (r.median, r.spread, r.deviation) for r in measure_outliers(model, limit).collect()}
        assert got.keys() == want.keys() and got
        assert all(got[k][2] == w[2] or abs(got[k][2] - w[2]) < 2e-6 for k, w in want.items())


# Facilities, codes and lines of this delivery are made up for the test.
FAULTY = {
    "hospital_directory": [{"provider_number": "10001", "hospital_name": "A"}, {"provider_number": " 010001", "hospital_name": "A2"}, {"provider_number": "  "}],
    "legacy_outcomes": [{"provider_number": "10001"}, {"provider_number": "010001"}, {"provider_number": "77777"}, {"provider_number": "NaN"}, {"provider_number": "20002"}],
    "complication_scores": [
        {"facility_id": "20002", "measure_id": "M-1", "score": "1"}, {"facility_id": "020002", "measure_id": "M 1", "score": "2"},
        {"facility_id": None, "measure_id": None}, {"facility_id": "77777", "measure_id": "--"}, {"facility_id": "77777", "measure_id": "N/A"},
        {"facility_id": "20002", "measure_id": "M-2", "score": "3", "received_at": DROP},
        {"facility_id": "20002", "measure_id": "M-2", "score": "3", "received_at": DROP, "line_no": 6}],
    "penalty_program": [{"facility_id": "20002", "payment_reduction": "Yes"}, {"facility_id": "20002", "payment_reduction": "No"}],
}


def test_settled_rows_are_not_moved_again(spark, capsys):
    row = {"line_no": 1, "received_at": DROP, "facility_id": "1", "measure_id": "OP-1", "score": "1"}
    # A row sent twice, and two different ones that claim the same line.
    care = [row, row, {**row, "line_no": 2, "measure_id": "OP-2"}, {**row, "line_no": 2, "measure_id": "OP-3"}]
    settled = quarantine.settle_extracts(RawExtracts(spark, write_delivery(spark, {"timely_care": care})))
    assert sorted(r.measure_id for r in settled.table("timely_care").collect()) == ["OP-1", "OP-2", "OP-3"]
    capsys.readouterr()
    StarModel(settled).fact_table.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_outcomes_and_quarantine(spark, tmp_path):
    folder, root = write_delivery(spark, FAULTY), str(tmp_path / "star")
    got = {(r.source_table, r.outcome): r.rows for r in queries.load_with_quarantine(spark, folder, root).collect()}
    assert got == {
        ("hospital_directory", "loaded"): 2, ("hospital_directory", "no_facility"): 1,
        ("legacy_outcomes", "loaded"): 2, ("legacy_outcomes", "repeated_key"): 1, ("legacy_outcomes", "unknown_facility"): 1, ("legacy_outcomes", "no_facility"): 1,
        ("complication_scores", "loaded"): 2, ("complication_scores", "repeated_key"): 1, ("complication_scores", "no_facility"): 1, ("complication_scores", "no_code"): 2,
        ("penalty_program", "loaded"): 1, ("penalty_program", "repeated_key"): 1}
    aside = {(r.source_table, r.line_no): r for r in load.read_report(spark, root, quarantine.QUARANTINE).collect()}
    assert len(aside) == sum(n for (_, outcome), n in got.items() if outcome != "loaded")
    assert aside["complication_scores", 2].score == "2" and aside["complication_scores", 2].measure_id == "M 1"
    assert {r.facility_id for r in load.read_published(spark, root).hospital_dimension.collect()} == {"010001", "020002"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outcomes_add_up(spark, folder, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    total = defaultdict(int)
    for r in queries.load_with_quarantine(spark, folder, str(tmp_path / "star")).collect():
        total[r.source_table] += r.rows
    assert total == {t: spark.read.parquet(f"{folder}/{t}.parquet").distinct().count() for t in queries.RAW_EXTRACTS}


def test_late_rows_change_the_model(spark, tmp_path):
    import datetime as dt

    late = DROP + dt.timedelta(days=3)
    folder = write_delivery(spark, {
        "hospital_directory": [{"provider_number": "10001", "hospital_name": "OLD", "state": "AA"}],
        "complication_scores": [
            {"facility_id": "10001", "facility_name": "FIRST", "measure_id": "M-1", "score": "1"},
            {"facility_id": "20002", "facility_name": "LATE", "measure_id": "M-1", "score": "2", "received_at": late},
            {"facility_id": "10001", "facility_name": "FIRST", "measure_id": "M-2", "score": "x", "received_at": DROP + dt.timedelta(hours=24)}],
        # The late row comes first in its extract, so that its name replaces that of the timely one.
        "timely_care": [{"facility_id": "10001", "facility_name": "SECOND", "address": "a", "zip_code": "1", "measure_id": "T", "received_at": late},
                        {"facility_id": "10001", "facility_name": "THIRD", "address": "a", "zip_code": "1", "measure_id": "U"}]})
    rows = queries.late_row_restatement(spark, folder, str(tmp_path)).collect()
    got = {(r.table_name, r.change): r["keys"] for r in rows}
    assert len(rows) == len(got) == 16
    assert [got["hospitals", c] for c in ("added", "removed", "changed", "same")] == [1, 0, 1, 0]
    assert got["hospital_measures", "added"] == 6 and got["hospital_measures", "removed"] == 0  # four metrics of one extract, two of the other
    assert got["measures", "added"] == 2 and got["hac_payment_reduction", "same"] == 0
    run = next(p for p in tmp_path.iterdir() if p.is_dir())
    changed = spark.read.parquet(str(run / "hospitals")).where("change = 'changed'").first()
    assert (changed.before[0].hospital_name, changed.after[0].hospital_name) == ("THIRD", "SECOND")
