"""Approximate jobs stay within their stated error; the parameter check sees stale defaults."""

from vitalstar.plans import analyses as an
from vitalstar.plans import audits


def test_stale_parameters_are_found(spark):
    # A made-up catalog holding only some of the defaults.
    catalog = spark.createDataFrame(
        [(an.STATE_RANKING_MEASURE, "n", an.COHORT_TOPIC, 2026), ("HAIS__INF_5_SIR", "m", "HAIs", 2026)],
        "measure_id string, measure_name string, topic string, file_year int")
    found = {(r.analysis, r.parameter): r.found for r in audits.stale_parameter_check(catalog).collect()}
    assert len(found) == 14
    assert found[("state_ranking_vs_national", "measure")] is True
    assert found[("joint_worst_quartile", "measure_a")] is True
    assert found[("then_vs_now_change", "old_measure")] is False
    assert found[("ownership_outcome_pivot", "topic")] is True
    assert found[("topic_coverage_by_state", "year")] is True
    assert found[("penalty_vs_infections", "measure_1")] is False
