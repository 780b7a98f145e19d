"""The load gate, publishing, CSV export and topic refresh."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.delivery import write_delivery
from vitalstar.plans import load
from vitalstar.plans.model import RawExtracts, StarModel
from vitalstar.sources.raw import read_csv_text, restore_types, scan_extract, table_path, write_csv


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_build_publishes_typed_tables(spark, sf0001):
    root = tempfile.mkdtemp(prefix="load-")
    m = StarModel.from_folder(spark, sf0001)
    counts = {r.table_name: r.row_count for r in load.build_star_schema(m, root).collect()}
    loaded = load.read_published(spark, root)
    for name, df in m.tables().items():
        assert counts[name] == df.count()
        assert as_set(loaded.tables()[name]) == as_set(load.typed(name, df))
    facts_dir = os.path.join(root, "runs", load.latest_run(spark, root), "hospital_measures")
    assert sorted(os.listdir(facts_dir))[:2] == ["_SUCCESS", "file_year=2011"] or "file_year=2026" in os.listdir(facts_dir)


def test_violation_blocks_publishing_and_keeps_previous(spark, sf0001):
    root = tempfile.mkdtemp(prefix="load-")
    load.build_star_schema(StarModel.from_folder(spark, sf0001), root)
    before = load.latest_run(spark, root)
    # Two codes that slug to one measure ID for one facility, and an outcome with no directory listing.
    bad = write_delivery(spark, {
        "timely_care": [{"facility_id": "1", "measure_id": "x-1", "score": "1"},
                        {"facility_id": "1", "measure_id": "x_1", "score": "2"}],
        "legacy_outcomes": [{"provider_number": "99", "death_rate_heart_attack": "1.0"}],
    })
    with pytest.raises(load.LoadValidationError) as err:
        load.build_star_schema(StarModel.from_folder(spark, bad), root)
    assert "duplicate keys" in str(err.value) and "orphan rows" in str(err.value)
    assert load.latest_run(spark, root) == before
    assert len(os.listdir(os.path.join(root, "runs"))) == 1


def test_csv_export_round_trips(spark, sf0001):
    out = tempfile.mkdtemp(prefix="export-")
    m = StarModel.from_folder(spark, sf0001)
    load.export_clean_csv(m, out)
    for name, df in m.tables().items():
        typed = load.typed(name, df)
        back = restore_types(read_csv_text(spark, os.path.join(out, name)), typed.schema)
        assert as_set(back) == as_set(typed)


def test_raw_csv_round_trip_keeps_quotes_and_blanks(spark):
    # Made-up cells with commas, quotes, line breaks, padding and tokens.
    folder = write_delivery(spark, {"timely_care": [
        {"facility_id": " 010001 ", "footnote": "1, 3", "measure_name": 'say "hi"', "score": "", "sample": "NA"},
        {"facility_id": "10002", "footnote": "line\nbreak", "score": " N/A ", "sample": None},
    ]})
    raw = spark.read.parquet(table_path(folder, "timely_care"))
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "timely_care")
    write_csv(raw, out)
    back = restore_types(read_csv_text(spark, out, columns=raw.columns), raw.schema)
    assert as_set(back) == as_set(scan_extract(spark, table_path(folder, "timely_care")))


def test_topic_refresh_replaces_only_its_topic(spark, sf0001):
    root = tempfile.mkdtemp(prefix="load-")
    m = StarModel.from_folder(spark, sf0001)
    load.build_star_schema(m, root)
    first = load.read_published(spark, root)
    out = {r.stage: r for r in load.topic_refresh(root, RawExtracts(spark, sf0001), "HAIs").collect()}
    assert out["before"].fact_rows == out["after"].fact_rows and out["after"].catalog_rows == 36
    second = load.read_published(spark, root)
    others = F.col("measure_id").startswith("HAIS__") == F.lit(False)
    assert as_set(first.fact_table.where(others)) == as_set(second.fact_table.where(others))
    assert as_set(first.fact_table) == as_set(second.fact_table)


def test_refreshes_write_only_their_topic_and_keep_older_runs(spark):
    def delivery(score, *codes):
        care = [{"line_no": n, "facility_id": "1", "measure_id": c, "score": score} for n, c in enumerate(codes)]
        return write_delivery(spark, {"timely_care": care, "spending_scores": [{"line_no": 1, "facility_id": "1", "measure_id": "SP-1", "score": score}]})

    def values(run_id):
        facts = load.read_published(spark, root, run_id).fact_table.where("value is not null").collect()
        return {r.measure_id.split("__")[1]: r.value for r in facts}
    root = tempfile.mkdtemp(prefix="load-")
    load.build_star_schema(StarModel.from_folder(spark, delivery("1", "OP-1", "OP-2")), root)
    runs = [load.latest_run(spark, root)]
    topics = {s.source_table: s.topic for s in RawExtracts(spark, delivery("1", "OP-1")).specs}
    for score, table, codes in (("2", "timely_care", ["OP-2", "OP-3"]), ("3", "spending_scores", ["OP-1"]), ("4", "timely_care", ["OP-1"])):
        load.topic_refresh(root, RawExtracts(spark, delivery(score, *codes)), topics[table])
        runs.append(load.latest_run(spark, root))
        written = spark.read.parquet(f"{root}/runs/{runs[-1]}/hospital_measures").select("measure_id").distinct().collect()
        assert len({r[0].split("__")[0] for r in written}) == 1
    assert [values(r) for r in runs] == [
        {"OP_1": 1, "OP_2": 1, "SP_1": 1}, {"OP_2": 2, "OP_3": 2, "SP_1": 1}, {"OP_2": 2, "OP_3": 2, "SP_1": 3}, {"OP_1": 4, "SP_1": 3}]
    assert len(load.fact_runs(spark, root, runs[-1])) == 3


def test_failed_load_lists_every_violation(spark):
    bad = write_delivery(spark, {"timely_care": [
        {"line_no": 2 * k + n, "facility_id": str(k), "measure_id": code, "score": "1"}
        for k in range(25) for n, code in enumerate(("x-1", "x_1"))]})
    with pytest.raises(load.LoadValidationError) as err:
        load.build_star_schema(StarModel.from_folder(spark, bad), tempfile.mkdtemp(prefix="load-"))
    folder = str(err.value).rsplit(" ", 1)[1]
    listed = spark.read.parquet(f"{folder}/duplicate-keys")
    assert listed.where("key_value like '%__X_1'").count() == 25
    assert f"duplicate keys in hospital_measures: {listed.count()}" in str(err.value)


def test_validated_facts_are_stored_in_the_order_of_their_key(spark, sf0001):
    facts = load.validated_tables(StarModel.from_folder(spark, sf0001))["hospital_measures"]
    assert facts.inputFiles() and facts.columns == list(load.TABLE_COLUMNS["hospital_measures"])
    assert facts.select("measure_id").where("measure_id is null").count() == 0
    for path in facts.inputFiles():
        keys = [tuple(r) for r in spark.read.parquet(path).select(*load.FACT_ORDER).toLocalIterator()]
        assert keys == sorted(keys)


def test_refresh_takes_in_new_facilities(spark):
    def care(*ids):
        return {"timely_care": [{"line_no": n, "facility_id": i, "measure_id": "OP-1", "score": "1"} for n, i in enumerate(ids)]}
    root = tempfile.mkdtemp(prefix="load-")
    load.build_star_schema(StarModel.from_folder(spark, write_delivery(spark, care("1"))), root)
    load.topic_refresh(root, RawExtracts(spark, write_delivery(spark, care("1", "2"))), "Timely_and_Effective_Care")
    assert {r.facility_id for r in load.read_published(spark, root).hospital_dimension.collect()} == {"000001", "000002"}


def test_nothing_published_yet(spark):
    assert load.latest_run(spark, tempfile.mkdtemp(prefix="load-")) is None
