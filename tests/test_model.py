"""Reshape, reconciliation and analysis rules on hand-made deliveries."""

import pytest
from pyspark.sql import functions as F

from tests.delivery import write_delivery
from vitalstar.plans import analyses as an
from vitalstar.plans import audits
from vitalstar.plans.model import StarModel


def model(spark, tables):
    return StarModel.from_folder(spark, write_delivery(spark, tables))


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_long_score_bare_code_and_suffixed_metric(spark):
    m = model(spark, {"timely_care": [
        {"facility_id": "10001", "measure_id": "x-1", "measure_name": "X one", "score": "N/A", "sample": "12"},
    ]})
    facts = rows(m.fact_table.where(F.col("measure_id").startswith("TIMELY")), "facility_id", "measure_id", "value")
    assert facts == [("010001", "TIMELY_AND_EFFECTIVE_CARE__X_1", None),
                     ("010001", "TIMELY_AND_EFFECTIVE_CARE__X_1__SAMPLE", 12.0)]


def test_declared_and_coded_layouts_keep_null_rows(spark):
    m = model(spark, {
        "legacy_outcomes": [{"provider_number": "7", "death_rate_heart_attack": "12.5"}],
        "readmission_program": [{"facility_id": "7", "measure_name": "RDM-30-CARD-RRP", "number_of_discharges": "40",
                                 "excess_readmission_ratio": "Too Few to Report"}],
    })
    legacy = m.fact_table.where(F.col("file_year") == 2011)
    assert legacy.count() == 6
    assert rows(legacy.where(F.col("value").isNotNull()), "measure_id", "value") == [
        ("LEGACY2011_MORTALITY_HEART_ATTACK", 12.5)]
    readm = m.fact_table.where(F.col("measure_id").startswith("READMISSIONS"))
    assert readm.count() == 5
    assert rows(readm.where(F.col("value").isNotNull()), "measure_id", "value") == [
        ("READMISSIONS_REDUCTION_PROGRAM__RDM_30_CARD_RRP__NUMBER_OF_DISCHARGES", 40.0)]


def test_resent_rows_count_once(spark):
    row = {"line_no": 5, "facility_id": "10001", "measure_id": "SPND-1", "measure_name": "Spend", "score": "0.98"}
    m = model(spark, {"spending_scores": [row, dict(row)]})
    assert m.fact_table.where(F.col("measure_id").startswith("PAYMENT")).count() == 1


def test_catalog_takes_first_name_and_wide_columns(spark):
    m = model(spark, {"infection_scores": [
        {"line_no": 2, "facility_id": "1", "measure_id": "INF_1_SIR", "measure_name": "B", "score": "1"},
        {"line_no": 1, "facility_id": "2", "measure_id": "INF_1_SIR", "measure_name": "A", "score": "2"},
        {"line_no": 3, "facility_id": "3", "measure_id": "INF_2_SIR", "measure_name": None, "score": "2"},
    ]})
    cat = {r.measure_id: r.measure_name for r in m.measure_catalog.collect()}
    assert cat["HAIS__INF_1_SIR"] == "A"
    assert cat["HAIS__INF_2_SIR"] == "INF_2_SIR"
    # The penalty extract has no rows, but its discovered columns are still measures.
    assert cat["HAC_REDUCTION_PROGRAM__LBI_SIR"] == "lbi_sir"
    assert "HAC_REDUCTION_PROGRAM__LBI_SIR_FOOTNOTE" not in cat
    assert cat["LEGACY2011_READMISSION_PNEUMONIA"] == "Readmission Rate - Pneumonia (2011)"


def test_survivor_is_most_complete_then_latest_source(spark):
    m = model(spark, {
        "complication_scores": [{"facility_id": "9", "facility_name": "ONE", "address": "1 A ST", "zip_code": "11111",
                                 "measure_id": "M"}],
        "infection_scores": [{"facility_id": "9", "facility_name": "TWO", "address": "2 B ST", "zip_code": "22222",
                              "measure_id": "M"}],
        "readmission_program": [{"facility_id": "9", "facility_name": "THREE", "measure_name": "R"}],
    })
    s = m.entity_survivors.collect()
    assert len(s) == 1 and s[0].source_topic == "HAIs" and s[0].hospital_name == "TWO" and s[0].zip_code == "22222"


def test_era_merge_flags_and_fill(spark):
    m = model(spark, {
        "hospital_directory": [
            {"provider_number": "1", "hospital_name": "OLD ONLY", "city": "X"},
            {"provider_number": "3", "hospital_name": "BOTH OLD", "city": "OLDCITY", "hospital_ownership": "Government-Local"},
            {"provider_number": "4", "hospital_name": None, "city": "Y"},
        ],
        "spending_scores": [
            {"facility_id": "2", "facility_name": "NEW ONLY", "city_town": "Z", "measure_id": "SPND-1"},
            {"facility_id": "000003", "facility_name": "BOTH NEW", "city_town": None, "measure_id": "SPND-1"},
        ],
    })
    h = {r.facility_id: r for r in m.hospital_dimension.collect()}
    assert (h["000001"].in_2011_data, h["000001"].in_2026_data) == (1, 0)
    assert (h["000002"].in_2011_data, h["000002"].in_2026_data) == (0, 1)
    both = h["000003"]
    assert (both.in_2011_data, both.in_2026_data, both.hospital_name, both.city) == (1, 1, "BOTH NEW", "OLDCITY")
    assert both.hospital_ownership == "Government - Local"
    # A 2011 listing without a name is still in the 2011 data.
    assert (h["000004"].in_2011_data, h["000004"].hospital_name) == (1, None)
    assert h["000001"].beds is None and h["000001"].has_name_conflict_2026 == 0


def test_name_conflicts_compare_exactly(spark):
    m = model(spark, {
        "complication_scores": [
            {"facility_id": "1", "facility_name": "A", "measure_id": "M"},
            {"facility_id": "2", "facility_name": "A", "measure_id": "M"},
            {"facility_id": "3", "facility_name": "A", "measure_id": "M"},
            {"facility_id": "4", "facility_name": "A", "measure_id": "M"},
            {"facility_id": "4", "facility_name": "B", "measure_id": "N"},
        ],
        "infection_scores": [
            {"facility_id": "1", "facility_name": "A", "measure_id": "M"},
            {"facility_id": "2", "facility_name": None, "measure_id": "M"},
            {"facility_id": "3", "facility_name": "a", "measure_id": "M"},
        ],
    })
    flags = {r.facility_id: r.has_name_conflict for r in m.name_conflict_flags.collect()}
    # Facility 4 has two names within one extract only; its candidate is its first row.
    assert flags == {"000001": 0, "000002": 0, "000003": 1, "000004": 0}


COLLIDING = [
    {"line_no": 1, "facility_id": "1", "measure_id": "x-1", "measure_name": "First", "score": "1", "sample": "2"},
    {"line_no": 2, "facility_id": "1", "measure_id": "x_1", "measure_name": "Second", "score": "3", "sample": "4"},
]


def test_codes_that_share_an_id_repeat_facts_but_not_the_catalog(spark):
    m = model(spark, {"timely_care": COLLIDING})
    pk = rows(audits.primary_key_violations(m.tables()), "table_name", "key_value", "rows")
    assert ("hospital_measures", "000001|TIMELY_AND_EFFECTIVE_CARE__X_1", 2) in pk
    assert ("hospital_measures", "000001|TIMELY_AND_EFFECTIVE_CARE__X_1__SAMPLE", 2) in pk
    assert not [r for r in pk if r[0] == "measures"]
    collisions = rows(audits.measure_id_collisions(m), "measure_id", "sources")
    assert ("TIMELY_AND_EFFECTIVE_CARE__X_1", 2) in collisions


def test_codes_that_share_an_id_at_two_facilities_count_once(spark):
    m = model(spark, {"timely_care": [COLLIDING[0], COLLIDING[1] | {"facility_id": "2"}]})
    named = {r.measure_id: r.measure_name for r in m.measure_catalog.where("topic = 'Timely_and_Effective_Care'").collect()}
    assert named["TIMELY_AND_EFFECTIVE_CARE__X_1"] == "First" and len(named) == 2
    cells = {r.topic: r.total_cells for r in an.completeness_by_topic(m).collect()}
    assert cells["Timely_and_Effective_Care"] == 4
    assert not audits.primary_key_violations(m.tables()).collect()


def test_ranking_of_all_measures_holds_each_single_ranking(spark, sf0001):
    m = StarModel.from_folder(spark, sf0001)
    one = an.state_ranking_vs_national(m).collect()
    every = an.all_measures_state_ranking(m).where(f"measure_id = '{an.STATE_RANKING_MEASURE}'").drop("measure_id").collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, every))


def test_state_ranking_overall_mean_includes_dropped_groups(spark):
    measure = "COMPLICATIONS_AND_DEATHS__DTH_30_CARD"
    facts = [{"facility_id": str(i), "state": "AA", "facility_name": f"H{i}", "measure_id": "DTH-30-CARD", "score": "10"}
             for i in range(1, 6)]
    facts.append({"facility_id": "6", "state": "BB", "facility_name": "H6", "measure_id": "DTH-30-CARD", "score": "70"})
    m = model(spark, {"complication_scores": facts})
    out = an.state_ranking_vs_national(m, measure).collect()
    assert [tuple(r) for r in out] == [("AA", 10.0, 5, 20.0, -10.0, 1)]


def test_rank_shares_ties(spark):
    facts = []
    for state, values in (("AA", ["9", "10"]), ("BB", ["9.5"] * 2), ("CC", ["7"] * 2)):
        for v in values:
            n = len(facts) + 1
            facts.append({"facility_id": str(n), "state": state, "measure_id": "DTH-30-CARD", "score": v})
    m = model(spark, {"complication_scores": facts})
    out = an.state_ranking_vs_national(m, min_entities=1).collect()
    assert [(r.state, r.avg_mortality_rate, r.worst_to_best_rank) for r in out] == [
        ("AA", 9.5, 1), ("BB", 9.5, 1), ("CC", 7.0, 3)]


def test_penalty_counts_flagged_facility_with_unrelated_facts(spark):
    m = model(spark, {
        "penalty_program": [{"facility_id": "1", "payment_reduction": "Yes", "total_hac_score": "5"},
                            {"facility_id": "2", "payment_reduction": "Yes"},
                            {"facility_id": "3", "payment_reduction": "N/A"}],
        "infection_scores": [{"facility_id": "2", "measure_id": "INF_1_SIR", "score": "0.5"}],
    })
    out = {r.payment_reduction: r for r in an.penalty_vs_infections(m).collect()}
    assert set(out) == {"Yes"}
    assert out["Yes"].num_hospitals == 2 and out["Yes"].avg_clabsi_sir == 0.5 and out["Yes"].avg_mrsa_sir is None


def test_coverage_skips_facilities_without_values(spark):
    facts = [{"facility_id": str(i), "state": "AA", "measure_id": "SPND-1", "score": "1"} for i in range(1, 11)]
    facts.append({"facility_id": "11", "state": "AA", "measure_id": "SPND-1", "score": "Not Available"})
    m = model(spark, {"spending_scores": facts})
    out = an.topic_coverage_by_state(m).collect()
    assert [tuple(r) for r in out] == [("AA", 1.0, 10)]


def test_completeness_law_and_overlap_law(spark, sf0001):
    m = StarModel.from_folder(spark, sf0001)
    for r in an.completeness_by_topic(m).collect():
        assert r.reported + r.missing == r.total_cells
    o = audits.era_overlap_summary(m.hospital_dimension).first()
    assert o.in_2011 + o.in_2026 - o.in_both == o.total_facilities


def test_fact_rows_are_input_rows_times_metrics(spark, sf0001):
    m = StarModel.from_folder(spark, sf0001)
    ex = m.extracts
    distinct = ex.table("legacy_outcomes").select("line_no").distinct().count()
    assert m.fact_table.where(F.col("file_year") == 2011).count() == distinct * 6
    tc = ex.table("timely_care").select("line_no").distinct().count()
    assert m.facts_in_topic("Timely_and_Effective_Care").count() == tc * 2


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, sf0001, partitions):
    m = StarModel.from_folder(spark, sf0001)
    base = sorted(tuple(r) for r in an.state_measure_means(m).collect())
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        again = sorted(tuple(r) for r in an.state_measure_means(StarModel.from_folder(spark, sf0001)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(base) == len(again)
    for a, b in zip(base, again):
        assert a[:4] == b[:4] and (a[4] is None and b[4] is None or abs(a[4] - b[4]) < 1e-9)
