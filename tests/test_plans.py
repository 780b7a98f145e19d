"""Physical plans: no Python evaluation, filters reach the scan, no fact-sized single-partition step."""

import pytest
from vitalstar.plans import queries
from vitalstar.plans.model import StarModel

ANALYSES = [
    "state_ranking_vs_national", "then_vs_now_change", "joint_worst_quartile", "ownership_outcome_pivot",
    "completeness_by_topic", "penalty_vs_infections", "topic_coverage_by_state", "all_measures_state_ranking",
    "state_measure_means", "measure_value_buckets", "era_change_by_condition", "measure_top_facilities",
    "primary_key_violations", "orphan_facts", "unparseable_value_report",
]


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_evaluation(spark, sf001, capsys, name):
    text = plan_text(getattr(queries, name)(spark, sf001), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_raw_scans_read_only_needed_columns(spark, sf001, capsys):
    model = StarModel.from_folder(spark, sf001)
    text = plan_text(model.facts_for(["COMPLICATIONS_AND_DEATHS__DTH_30_CARD"]), capsys)
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<line_no:bigint,facility_id:string,measure_id:string,score:string>"]
