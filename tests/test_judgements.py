"""Matched comparisons, source reliability and rank intervals, against plain calculations on the same rows."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from vitalstar.operators.nearest import nearest_partners
from vitalstar.operators.redraws import redrawn_sums
from vitalstar.operators.reliability import settle_claims
from vitalstar.plans import queries
from vitalstar.plans.model import StarModel

CLAIMS = "attribute string, subject string, source string, rank int, value string"


def plain_reliability(claims):
    """The definition, subject by subject. ``claims`` are rows of ``CLAIMS``."""
    out, picked = {}, {}
    for attribute in {c[0] for c in claims}:
        subjects = defaultdict(list)
        for _, subject, source, rank, value in (c for c in claims if c[0] == attribute):
            subjects[subject].append((rank, source, value))
        subjects = {s: c for s, c in subjects.items() if len(c) > 1}
        made = Counter(source for c in subjects.values() for _, source, _ in c)
        weights = dict.fromkeys(made, 10**6)
        for _ in range(20):
            right = Counter()
            for s, found in subjects.items():
                best = max({v for *_, v in found}, key=lambda v: (sum(weights[o] for _, o, w in found if w == v), max(r for r, _, w in found if w == v)))
                picked[attribute, s] = best
                right.update(o for _, o, v in found if v == best)
            new = {o: int(right[o] * 10**6 / n + 0.5) for o, n in made.items()}
            if new == weights:
                break
            weights = new
        out.update({(attribute, o): (n, right[o]) for o, n in made.items()})
    return out, picked


def assert_settled(spark, claims, folder):
    want, picked = plain_reliability(claims)
    got = settle_claims(spark.createDataFrame(claims, CLAIMS), folder).collect()
    assert {(r.attribute, r.source): (r.claims, r.confirmed) for r in got} == want
    assert {(r.attribute, r.subject): r.value for r in spark.read.parquet(f"{folder}/picked").collect()} == picked
    return {(r.attribute, r.source): r.reliability for r in got}


def test_reliability_recovers_planted_error_rates(spark, tmp_path):
    rng = np.random.default_rng(3)
    right = {"a": 0.95, "b": 0.9, "c": 0.6, "d": 0.5}
    # Wrong values are few, so bad sources often agree with each other.
    claims = [(attribute, f"s{k}", source, rank, "true" if rng.random() < p else f"wrong {rng.integers(2)}")
              for attribute in ("name", "city") for k in range(1500) for rank, (source, p) in enumerate(right.items()) if rng.random() < 0.8]
    found = assert_settled(spark, claims, str(tmp_path / "settled"))
    assert all(abs(found["name", s] - p) < 0.1 for s, p in right.items())
    assert settle_claims(spark.createDataFrame([], CLAIMS), str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reliability_of_a_delivery(spark, folder, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = StarModel.from_folder(spark, folder).entity_candidates.where("facility_id is not null").collect()
    claims = [(a, r.facility_id, r.source_topic, r.source_rank, r[a]) for r in rows for a in queries.ENTITY_ATTRIBUTES if r[a] is not None]
    want, _ = plain_reliability(claims)
    got = queries.source_reliability(spark, folder, str(tmp_path)).collect()
    assert {(r.attribute, r.source_topic): (r.claims, r.confirmed) for r in got} == want and got


def test_nearest_partners_match_plain_search(spark):
    rng = np.random.default_rng(4)
    # One group holds most rows and many of its places are shared; another has no partner.
    rows = [("hot" if k % 5 else f"g{k % 4}", float(rng.integers(0, 900)), f"{k:04d}", bool(rng.random() < 0.2)) for k in range(3000)]
    rows += [("alone", 1.0, "x", False), ("alone", 2.0, "y", False), ("unasked", 1.0, "z", True)]
    want = {}
    for g, p, _, partner in rows:
        near = [(abs(q - p), key, q) for h, q, key, other in rows if other and h == g] if not partner and (g, p) not in want else []
        if near:
            want[g, p] = min(near)[1:]
    df = spark.createDataFrame(rows, "g string, p double, key string, partner boolean")
    for partitions in (1, 7):
        got = nearest_partners(df, ["g"], "p", "key", "partner", partitions).collect()
        assert {(r.g, r.p): (r.partner, r.partner_position) for r in got} == want and len(got) == len(want)


def test_matched_comparison_of_a_delivery(spark, sf001, tmp_path):
    model = StarModel.from_folder(spark, sf001)
    types = {r.facility_id: r.hospital_type for r in model.hospital_dimension.collect()}
    flags = {r.facility_id: r.payment_reduction for r in model.payment_reduction_flags.collect()}
    sizes, values = defaultdict(float), {}
    for r in model.fact_table.where("value is not null").collect():
        if r.measure_id.startswith("READMISSIONS_REDUCTION_PROGRAM__") and r.measure_id.endswith("__NUMBER_OF_DISCHARGES"):
            sizes[r.facility_id] += r.value
        values[r.measure_id, r.facility_id] = r.value
    want = {}
    for m in ("HAIS__INF_1_SIR", "HAIS__INF_2_SIR", "HAIS__INF_5_SIR"):
        there = [(f, types[f], sizes[f], v) for (n, f), v in values.items() if n == m and types.get(f) and f in sizes]
        pairs = []
        for _, t, size, v in (x for x in there if flags.get(x[0]) == "Yes"):
            near = [(abs(s - size), f, w) for f, u, s, w in there if u == t and flags.get(f) == "No"]
            pairs += [(v, min(near)[2])] if near else []
        if pairs:
            want[m] = (len(pairs), *np.mean(pairs, axis=0))
    got = {r.measure_id: r for r in queries.matched_penalty_comparison(spark, sf001, str(tmp_path)).collect()}
    assert got.keys() == want.keys() and got
    assert all(got[m].pairs == n and abs(got[m].avg_penalised - a) < 6e-4 and abs(got[m].avg_matched - b) < 6e-4 for m, (n, a, b) in want.items())


def test_redraws_follow_the_same_law_in_blocks(spark):
    rows = [(None if k % 3 else "a", float(k % 7) ** 2, f"{k}") for k in range(900)]
    df = spark.createDataFrame(rows, "g string, v double, key string")
    for block_rows in (10_000, 37):
        drawn = defaultdict(list)
        for r in redrawn_sums(df, "g", "v", "key", 3000, block_rows=block_rows).collect():
            drawn[r.g].append(r.total)
        for g in (None, "a"):
            values = np.array([v for h, v, _ in rows if h == g])
            spread = np.sqrt(len(values)) * values.std()
            assert len(drawn[g]) == 3000 and abs(np.mean(drawn[g]) - values.sum()) < 0.1 * spread and abs(np.std(drawn[g]) / spread - 1) < 0.07
    assert redrawn_sums(df.repartition(5), "g", "v", "key", 50).exceptAll(redrawn_sums(df, "g", "v", "key", 50)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rank_intervals_of_a_delivery(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    model = StarModel.from_folder(spark, folder)
    facts = model.facts_for(["COMPLICATIONS_AND_DEATHS__DTH_30_CARD"]).where("value is not null")
    values = defaultdict(list)
    for r in facts.join(model.hospital_dimension.select("facility_id", "state"), "facility_id").collect():
        values[r.state].append(r.value)
    got = {r.state: r for r in queries.state_ranking_intervals(spark, folder).collect()}
    assert got.keys() == {r.state for r in queries.state_ranking_vs_national(spark, folder).collect()}
    rng, states = np.random.default_rng(6), list(got)
    means = np.array([np.floor(rng.choice(values[s], (4000, len(values[s]))).mean(1) * 100 + 0.5 + 1e-7) for s in states])
    ranks = 1 + np.array([(means > m).sum(0) for m in means])
    for s, r in zip(states, ranks, strict=True):
        low, high = got[s].rank_low, got[s].rank_high
        assert low <= high and (r < low).mean() < 0.08 and (r <= low).mean() > 0.02 and (r > high).mean() < 0.08 and (r >= high).mean() > 0.02
