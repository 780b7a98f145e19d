"""Percentiles, pooled ratios, attribute effects, CSV loads and published analyses against plain calculations."""

import shutil

import pytest
from pyspark.sql import functions as F

from vitalstar.plans import analyses as an
from vitalstar.plans import load, queries
from vitalstar.plans.model import LoadedModel
from vitalstar.sources.layouts import column_roles
from vitalstar.sources.manifest import SourceSpec
from vitalstar.sources.raw import column_name, write_csv


def small_model(spark, facts, hospitals=(("a", "TX"), ("b", "TX"), ("c", "CA"), ("d", None))):
    return LoadedModel({
        "hospitals": spark.createDataFrame(list(hospitals), "facility_id string, state string"),
        "measures": spark.createDataFrame([("m", "Death rate"), ("n", "Cost")], "measure_id string, measure_name string"),
        "hospital_measures": spark.createDataFrame(facts, "facility_id string, measure_id string, value double"),
    })


def test_percentile_ranks(spark):
    facts = [("a", "m", 5.0), ("b", "m", 3.0), ("c", "m", 3.0), ("d", "m", 1.0), (None, "m", 1.0), ("a", "m", None),
             ("a", "n", 7.0), ("a", None, 2.0), ("b", None, 1.0)]
    got = an.facility_measure_percentile(small_model(spark, facts)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("a", "m", 5.0, 0.0), ("b", "m", 3.0, 0.25), ("c", "m", 3.0, 0.25), ("d", "m", 1.0, 0.75), (None, "m", 1.0, 0.75),
        ("a", "n", 7.0, 0.0), ("a", None, 2.0, 0.0), ("b", None, 1.0, 1.0)], key=str)


def test_pooled_ratios(spark):
    facts = [(f, f"HAIS__INF_1_{part}", v) for f, o, p in (("a", 1.0, 4.0), ("b", 3.0, 4.0), ("c", 2.0, 0.0), ("d", 5.0, None))
             for part, v in (("NUMERATOR", o), ("ELIGCASES", p))]
    got = {(r.level, r.state): (r.facilities, r.observed, r.predicted, r.ratio)
           for r in an.pooled_infection_ratios(small_model(spark, facts)).collect()}
    assert got == {("state", "TX"): (2, 4.0, 8.0, 0.5), ("state", "CA"): (1, 2.0, 0.0, None), ("nation", None): (3, 6.0, 8.0, 0.75)}


def test_attribute_effects(spark):
    facts = [("a", "m", 1.0), ("b", "m", 3.0), ("c", "m", 6.0), ("d", "m", 99.0), ("a", "n", 2.0), ("c", "n", 2.0)]
    got = {r.measure_id: tuple(r)[2:] for r in an.attribute_effects(small_model(spark, facts), ["state"]).collect()}
    between, total = 2 * (2 - 10 / 3) ** 2 + (6 - 10 / 3) ** 2, sum((v - 10 / 3) ** 2 for v in (1, 3, 6))
    share = between / total
    assert got["m"] == (2, 3, pytest.approx(share, abs=1e-6), pytest.approx(1 - (1 - share) * 2, abs=1e-6))
    assert got["n"] == (2, 2, None, None)
    assert [r.measure_id for r in an.attribute_effects(small_model(spark, facts), ["state"], "%DEATH%").collect()] == ["m"]


def test_headers_and_roles():
    assert [column_name(h) for h in (" Facility ID ", "City/Town", "Compared to National", "address_1")] == [
        "facility_id", "city_town", "compared_to_national", "address_1"]
    spec = SourceSpec("Timely", "timely_care", "long_score", 2026, "measure_id", "score")
    assert column_roles(spec, ["facility_id", "measure_id", "score", "sample", "footnote", "Unnamed: 5", "_c6"]) == [
        ("facility_id", "id"), ("measure_id", "code"), ("score", "metric"), ("sample", "metric"), ("footnote", "excluded"),
        ("Unnamed: 5", "excluded"), ("_c6", "excluded")]


def test_csv_delivery_equals_parquet_delivery(spark, sf0001, tmp_path):
    for name in queries.RAW_EXTRACTS:
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        write_csv(df.toDF(*[f" {c.replace('_', ' ').title()} " for c in df.columns]), f"{tmp_path}/in/{name}.csv")
    shutil.copy(f"{sf0001}/topic_manifest.parquet", tmp_path / "in")
    queries.load_csv_delivery(spark, f"{tmp_path}/in", f"{tmp_path}/csv").collect()
    counts = queries.publish_and_analyse(spark, sf0001, f"{tmp_path}/parquet").collect()
    assert {r.analysis for r in counts} == set(an.STANDARD_ANALYSES)
    ours, theirs = (load.read_published(spark, f"{tmp_path}/{kind}").tables() for kind in ("csv", "parquet"))
    for name, df in ours.items():
        assert df.count() == theirs[name].count() > 0
        assert df.exceptAll(theirs[name]).isEmpty(), name
    ranking = an.state_ranking_vs_national(load.read_published(spark, f"{tmp_path}/parquet"))
    stored = spark.read.parquet(f"{tmp_path}/parquet/analyses/state_ranking_vs_national")
    assert stored.exceptAll(ranking).isEmpty() and stored.where(F.col("state").isNotNull()).count() > 0
