"""Facts that are compared and added up by key before they are laid out one by one."""

import datetime as dt
import re

import pytest

from tests.delivery import DROP, write_delivery
from vitalstar.plans import analyses as an
from vitalstar.plans import audits, queries
from vitalstar.plans.audits import TABLE_KEYS
from vitalstar.plans.model import LoadedModel, RawExtracts, StarModel
from vitalstar.plans.restatement import TimelyExtracts, compare_facts, compare_tables


@pytest.fixture(scope="module")
def folder(spark):
    """Made up for the tests: codes that share a slug, a copy, a late row for a known key, and rows without a facility or code."""
    def row(line, facility, code, score, late=0, **more):
        return {"line_no": line, "facility_id": facility, "measure_id": code, "score": score, "state": "TX",
                "received_at": DROP + dt.timedelta(hours=late), **more}
    scores = [row(1, "1", "X-1", "5", denominator="7"), row(2, "1", "X_1", "6", late=30), row(3, "2", "X-1", "5"), row(3, "2", "X-1", "5"),
              row(4, "3", "Y", "1", late=48), row(5, None, "Y", "1"), row(6, None, "Y", "2"), row(7, "1", None, "9"), row(8, "1", "---", "4")]
    care = [row(1, "1", None, "3"), row(2, "2", "Z", None), row(3, "2", "X-1", "8", sample="2")]
    return write_delivery(spark, {"complication_scores": scores, "timely_care": care,
                                  "legacy_outcomes": [{"provider_number": "1", "death_rate_pneumonia": "2.5"}]})


def keyed_by_fact(df):
    """Whether facts are grouped by facility and measure one by one."""
    return re.search(r"Aggregate \[facility_id#\d+, measure_id#\d+", df._jdf.queryExecution().optimizedPlan().toString()) is not None


def plain(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_versions_of_facts_are_compared_in_one_pass(spark, folder):
    extracts = RawExtracts(spark, folder)
    timely = TimelyExtracts(extracts, 24)
    got = compare_facts(timely, extracts)
    tables = [StarModel(e).fact_table for e in (timely, extracts)]
    assert plain(got) == plain(compare_tables(*tables, TABLE_KEYS["hospital_measures"]))
    assert {r.change for r in got.select("change").distinct().collect()} == {"same", "added", "changed"}
    assert not keyed_by_fact(got)


def test_versions_with_shared_measure_ids(spark, folder):
    extracts = RawExtracts(spark, folder)
    twice = RawExtracts(spark, folder, [*extracts.specs, *extracts.specs])
    timely = TimelyExtracts(twice, 24)
    tables = [StarModel(e).fact_table for e in (timely, twice)]
    assert plain(compare_facts(timely, twice)) == plain(compare_tables(*tables, TABLE_KEYS["hospital_measures"]))


def one_by_one(model):
    """The same model with its facts as a plain table."""
    return LoadedModel(model.tables())


def test_state_ranking_adds_up_facts_by_key(spark, folder):
    model = StarModel.from_folder(spark, folder)
    got = an.all_measures_state_ranking(model, 1)
    assert plain(got) == plain(an.all_measures_state_ranking(one_by_one(model), 1)) != []
    assert "count(distinct" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_state_means_add_up_facts_by_key(spark, folder):
    model = StarModel.from_folder(spark, folder)
    got = an.state_measure_means(model)
    assert plain(got) == plain(an.state_measure_means(one_by_one(model)))
    unnamed = got.where("measure_id is null").collect()
    assert [(r.state, r.fact_rows, r.reporting_facilities, r.avg_value) for r in unnamed] == [("TX", 6, 1, 6.0)]
    assert not keyed_by_fact(got)


def test_repeated_keys_are_found_from_sums(spark, folder):
    tables = StarModel.from_folder(spark, folder).tables()
    got = queries.primary_key_violations(spark, folder)
    assert plain(got) == plain(audits.primary_key_violations(tables)) != []
    joined = got._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Filter \(.*fact_rows#\d+L? > 1", joined)
