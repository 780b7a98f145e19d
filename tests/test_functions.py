"""Cell-level cleaning rules on small hand-made inputs."""

import pytest
from pyspark.sql import functions as F

from vitalstar.functions import text as tx
from vitalstar.sources.raw import null_tokens_in_text


def one_col(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_scan_tokens_exact(spark):
    df = spark.createDataFrame([("NA",), ("None",), (" N/A ",), ('q "z", w',), ("",), ("Not Available",)], "v string")
    assert [r.v for r in null_tokens_in_text(df).collect()] == [None, None, " N/A ", 'q "z", w', None, "Not Available"]


def test_blank_to_null(spark):
    assert one_col(spark, ["\ta ", "   ", " nan ", " b ", None], tx.blank_to_null) == ["a", None, None, "b", None]


@pytest.mark.parametrize("raw, expected", [
    (" 1.5 ", 1.5), ("1e3", 1000.0), (".5", 0.5), ("+4", 4.0), ("-2.", -2.0),
    ("Not Available", None), ("Not Applicable", None), ("N/A", None), ("Too Few to Report", None), ("", None),
    ("high", None), ("1,234", None), ("12%", None), ("1d", None), ("0x1p3", None), ("NaN", None), ("inf", None),
    ("1_000", None), ("--", None), (" N/A ", None), (None, None),
])
def test_parse_measure(spark, raw, expected):
    assert one_col(spark, [raw], tx.parse_measure) == [expected]


def test_canonical_id(spark):
    got = one_col(spark, ["10001", " 42 ", "1234F", "1234567", None, "   ", "\t010001 "], tx.canonical_id)
    assert got == ["010001", "000042", "01234F", "1234567", None, None, "010001"]


def test_canonical_category(spark):
    got = one_col(spark, ["Government-Local", "Government  Federal", "Government Federal", "Co-op", None,
                          "Voluntary non-profit - Private", "\tProprietary ", "Voluntary  non-profit -  Church", ""],
                  tx.canonical_category)
    assert got == ["Government - Local", "Government - Federal", "Government - Federal", "Co-op", None, "Voluntary Non-Profit - Private", "Proprietary",
                   "Voluntary Non-Profit - Church", None]


def test_yes_no(spark):
    assert one_col(spark, ["Yes", "No", "yes", "Not Available", None], tx.yes_no_flag) == [1, 0, None, None, None]


def test_slugify(spark):
    got = one_col(spark, ["READM-30-HIP-KNEE-HRRP", " a__b (c) ", "Größe", "---", "SAF-90"], tx.slugify)
    assert got == ["READM_30_HIP_KNEE_HRRP", "A_B_C", "GR_E", "", "SAF_90"]
    assert [tx.slug_text(x) for x in ["READM-30-HIP-KNEE-HRRP", " a__b (c) ", "Größe", "---"]] == \
        ["READM_30_HIP_KNEE_HRRP", "A_B_C", "GR_E", ""]


def test_round_half_up(spark):
    df = spark.createDataFrame([(1.005,), (0.285,), (-0.001,), (-2.675,), (1e30,)], "x double")
    got = [r[0] for r in df.select(tx.round_half_up(F.col("x"), 2)).collect()]
    assert got == [1.01, 0.29, 0.0, -2.68, 1e30]


def test_ilike_ascii(spark):
    df = spark.createDataFrame([("Death rate for X",), ("DEATH RATE",), ("Déath rate",), (None,), ("death-rate",)], "v string")
    got = [r.v for r in df.where(tx.ilike_ascii(F.col("v"), "%death rate%")).collect()]
    assert got == ["Death rate for X", "DEATH RATE"]
    under = [r.v for r in df.where(tx.ilike_ascii(F.col("v"), "death_rate")).collect()]
    assert under == ["DEATH RATE", "death-rate"]


def test_measure_cell_class(spark):
    got = one_col(spark, ["1.5", " N/A ", None, "Too Few to Report", "12%", "high", ""], tx.measure_cell_class)
    assert got == ["numeric", "missing", "missing", "missing", "unparseable", "unparseable", "missing"]
