"""Large loads: each extract's rows are moved once, and the checks still find every fault."""

import pytest
from pyspark.sql import functions as F

from tests.delivery import write_delivery
from tests.test_plans import plan_text
from vitalstar.operators.entities import survivors_and_conflicts
from vitalstar.operators.reshape import REPEATED, marked_facts
from vitalstar.plans import analyses as an
from vitalstar.plans import audits, load
from vitalstar.plans.model import RawExtracts, StarModel


def test_exported_facts_are_moved_once_and_repeated_keys_marked(spark, capsys):
    care = [{"line_no": n, "facility_id": f, "measure_id": code, "score": "1", "sample": "2"}
            for n, f, code in ((1, "1", "x-1"), (1, "1", "x-1"), (2, "1", "x_1"), (3, "2", "x-1"), (4, "2", None))]
    extracts = RawExtracts(spark, write_delivery(spark, {"timely_care": care}))
    spec = extracts.spec("Timely_and_Effective_Care")
    facts = marked_facts(spec, extracts.table(spec.source_table))
    found = sorted((r.facility_id, str(r.measure_id).split("__")[-1], r[REPEATED]) for r in facts.collect())
    assert found == sorted([("000001", "X_1", True), ("000001", "SAMPLE", True)] * 2 + [("000002", "X_1", False), ("000002", "SAMPLE", False)]
                           + [("000002", "None", True)] * 2)
    assert plan_text(facts.select("*"), capsys).split("\n\n")[0].count("Exchange") == 1


def test_failed_export_names_repeated_keys(spark, tmp_path):
    care = [{"line_no": n, "facility_id": "1", "measure_id": code, "score": "1"} for n, code in enumerate(("x-1", "x_1"))]
    with pytest.raises(load.LoadValidationError, match="duplicate keys in hospital_measures: 2;"):
        load.export_clean_csv(StarModel.from_folder(spark, write_delivery(spark, {"timely_care": care})), str(tmp_path))


def test_candidates_of_a_facility_are_moved_once(spark, sf0001, capsys):
    model = StarModel.from_folder(spark, sf0001)
    expected = survivors_and_conflicts(model.entity_candidates)
    assert model.new_side.exceptAll(expected).isEmpty() and expected.exceptAll(model.new_side).isEmpty()
    assert plan_text(model.new_side.select("*"), capsys).split("\n\n")[0].count("Exchange") == 1


def test_facts_are_not_moved_to_find_orphans(spark, capsys):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)
    tables = {
        "hospitals": table([("a",)], "facility_id string"), "measures": table([("m",)], "measure_id string"),
        "hospital_measures": table([("a", "m"), ("b", "m"), (None, "m"), ("a", "n")], "facility_id string, measure_id string"),
        "hac_payment_reduction": table([("c",)], "facility_id string")}
    unknown = load.stored(audits.unknown_facilities(tables), "unknown-facilities")
    assert {r[0] for r in unknown.collect()} == {"b", None}
    got, plain = audits.orphan_facts(tables, unknown), audits.orphan_facts(tables)
    assert got.count() == 4 and got.exceptAll(plain).isEmpty() and plain.exceptAll(got).isEmpty()


def test_top_facilities_free_only_high_facts_of_copies(spark, capsys):
    # Copies share a line number; facility 7 reports the same value on two lines, which are two facts.
    care = [{"line_no": n, "facility_id": str(n % 400), "measure_id": "OP-1", "score": str(n % 90)} for n in range(400)]
    care += care[80:95] + [{"line_no": 900 + n, "facility_id": "7", "measure_id": "OP-1", "score": "89"} for n in range(2)]
    model = StarModel.from_folder(spark, write_delivery(spark, {"timely_care": care}))
    top = an.measure_top_facilities(model, 4)
    assert [(r.rank, r.facility_id, r.value) for r in top.where(F.col("measure_id").endswith("OP_1")).orderBy("rank").collect()] == [
        (1, "000007", 89), (2, "000007", 89), (3, "000089", 89), (4, "000179", 89)]
    text = plan_text(top, capsys)
    assert "BroadcastHashJoin" in text
