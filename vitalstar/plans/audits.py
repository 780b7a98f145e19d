"""Data-quality jobs: key, reference and required-column checks, and profiles of the raw extracts.

The checks are the load gate: :mod:`vitalstar.plans.load` refuses to publish when
any of them returns rows (or a non-zero count). Profiles return small DataFrames
that describe the extracts; all work is aggregation on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalstar.functions.text import canonical_category, canonical_id, measure_cell_class
from vitalstar.operators.reshape import REPEATED, _col, column_names, distinct_rows, union_all
from vitalstar.plans import analyses as an
from vitalstar.session import run_jobs
from vitalstar.sources.layouts import column_roles, metric_columns

# Keys and required columns of the four model tables.
TABLE_KEYS = {
    "hospitals": ("facility_id",),
    "measures": ("measure_id",),
    "hospital_measures": ("facility_id", "measure_id"),
    "hac_payment_reduction": ("facility_id", "file_year"),
}
REQUIRED_COLUMNS = {
    "hospitals": ("facility_id", "in_2011_data", "in_2026_data", "has_name_conflict_2026"),
    "measures": ("measure_id", "measure_name", "topic", "file_year"),
    "hospital_measures": ("facility_id", "measure_id", "file_year"),
    "hac_payment_reduction": ("facility_id", "file_year"),
}


def laid_out_by_key(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows range-partitioned and sorted by their key, with :data:`REPEATED`.

    Equal keys are then neighbours, so one shuffle serves the layout and the key check.
    """
    same = Window.partitionBy(*keys)
    return df.repartitionByRange(*keys).withColumn(REPEATED, F.count(F.lit(1)).over(same) > 1)


def primary_key_violations(tables: dict[str, DataFrame], fact_sums: DataFrame | None = None) -> DataFrame:
    """Key values held by more than one row, per model table; a null key part is written as ''.

    ``fact_sums``, a model's ``key_sums``, saves counting the facts one by one.
    """
    frames = []
    for name, keys in TABLE_KEYS.items():
        df = tables[name]
        if REPEATED in column_names(df):
            df = df.where(REPEATED)
        key_value = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
        rows = F.count(F.lit(1))
        if name == "hospital_measures" and fact_sums is not None:
            df, rows = fact_sums.where("fact_rows > 1 or measure_id is null"), F.sum("fact_rows")
        counts = df.groupBy(*keys).agg(rows.alias("rows")).where(F.col("rows") > 1)
        frames.append(counts.select(F.lit(name).alias("table_name"), key_value.alias("key_value"), "rows"))
    # Two key tuples can print alike ('a|' from ('a', '') and ('a', null)); add them up.
    return union_all(frames).groupBy("table_name", "key_value").agg(F.sum("rows").alias("rows"))


def unknown_facilities(tables: dict[str, DataFrame]) -> DataFrame:
    """Facility IDs of facts, null included, that have no row in ``hospitals``."""
    ids = tables["hospital_measures"].select("facility_id").distinct()
    return ids.join(tables["hospitals"].select("facility_id"), "facility_id", "left_anti")


def orphan_facts(tables: dict[str, DataFrame], unknown: DataFrame | None = None) -> DataFrame:
    """Fact and flag rows whose facility or measure has no parent row.

    ``unknown``, the stored :func:`unknown_facilities`, saves comparing the facts one by one: there are
    few such facilities or none, so the facts stay where they are.
    """
    hospitals = tables["hospitals"].select("facility_id")
    measures = tables["measures"].select("measure_id")
    facts = tables["hospital_measures"].select("facility_id", "measure_id")
    flags = tables["hac_payment_reduction"].select("facility_id")
    if unknown is None:
        orphans = facts.join(hospitals, "facility_id", "left_anti")
    else:
        orphans = facts.join(unknown, facts["facility_id"].eqNullSafe(unknown["facility_id"]), "left_semi")
    no_hospital = orphans.select(
        F.lit("hospital_measures").alias("child_table"), "facility_id", "measure_id", F.lit("hospitals").alias("missing_parent"))
    no_measure = facts.join(measures, "measure_id", "left_anti").select(
        F.lit("hospital_measures").alias("child_table"), "facility_id", "measure_id", F.lit("measures").alias("missing_parent"))
    no_flag_parent = flags.join(hospitals, "facility_id", "left_anti").select(
        F.lit("hac_payment_reduction").alias("child_table"), "facility_id",
        F.lit(None).cast("string").alias("measure_id"), F.lit("hospitals").alias("missing_parent"))
    return union_all([no_hospital, no_measure, no_flag_parent]).distinct()


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count of every required column, zeros included: one aggregate pass per table."""
    frames = []
    for name, cols in REQUIRED_COLUMNS.items():
        agg = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(agg.unpivot([], list(cols), "column_name", "null_rows").select(
            F.lit(name).alias("table_name"), "column_name", F.col("null_rows").cast("long").alias("null_rows")))
    return union_all(frames)


def era_overlap_summary(hospitals: DataFrame) -> DataFrame:
    """Facilities in total, in each era and in both."""
    return hospitals.agg(
        F.count(F.lit(1)).alias("total_facilities"),
        F.count_if(F.col("in_2011_data") == 1).alias("in_2011"),
        F.count_if(F.col("in_2026_data") == 1).alias("in_2026"),
        F.count_if((F.col("in_2011_data") == 1) & (F.col("in_2026_data") == 1)).alias("in_both"),
    )


def fact_null_rate(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Measures, fact rows, null values and the null share, as one row.

    The two counts come from separate inputs; they are stacked and summed rather
    than joined.
    """
    m = catalog.agg(F.count(F.lit(1)).alias("measures")).select(
        "measures", F.lit(0).cast("long").alias("fact_rows"), F.lit(0).cast("long").alias("null_values"))
    f = facts.agg(F.count(F.lit(1)).alias("fact_rows"), F.count_if(F.col("value").isNull()).alias("null_values")).select(
        F.lit(0).cast("long").alias("measures"), "fact_rows", "null_values")
    total = m.unionByName(f).agg(
        F.sum("measures").alias("measures"), F.sum("fact_rows").alias("fact_rows"), F.sum("null_values").alias("null_values"))
    return total.select("measures", "fact_rows", "null_values",
                        F.try_divide(F.col("null_values"), F.col("fact_rows")).cast("double").alias("null_share"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each model table."""
    return union_all([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ])


def source_profile(extracts) -> DataFrame:
    """Per topic: distinct facilities, distinct codes (null for wide layouts) and metric columns."""
    frames = []
    for spec, raw in extracts.sources():
        fid = canonical_id(_col(raw, spec.id_column))
        code = F.count_distinct(_col(raw, spec.code_column)) if spec.code_column else F.lit(None).cast("long")
        metrics = len(metric_columns(spec, column_names(raw)))
        frames.append(raw.agg(F.count_distinct(fid).alias("facilities"), code.alias("codes")).select(
            F.lit(spec.topic).alias("topic"), "facilities", F.col("codes").cast("long").alias("codes"),
            F.lit(metrics).cast("int").alias("metric_columns")))
    return union_all(frames)


def repeated_row_report(extracts, tables: list[str]) -> DataFrame:
    """Input rows, distinct rows and re-sent copies per raw extract.

    Rows that share a line number are copies of each other and rows with different
    line numbers differ in that column, so distinct rows are distinct line numbers.
    """
    frames = []
    for t in tables:
        raw = extracts.table(t)
        distinct = F.count_distinct("line_no") if "line_no" in column_names(raw) else F.lit(None)
        frames.append(raw.agg(F.count(F.lit(1)).alias("input_rows"), distinct.alias("distinct_rows")).select(
            F.lit(t).alias("table_name"), "input_rows", "distinct_rows",
            (F.col("input_rows") - F.col("distinct_rows")).alias("repeated_rows")))
    return union_all(frames)


def unparseable_value_report(extracts) -> DataFrame:
    """Per topic and metric column: cells that are numbers, missing markers or other text."""
    frames = []
    for spec, raw in extracts.sources():
        metrics = metric_columns(spec, column_names(raw))
        if not metrics:
            continue
        rows = distinct_rows(raw, metrics)
        long = rows.select(*metrics).unpivot([], metrics, "column_name", "cell")
        cls = measure_cell_class(F.col("cell"))
        agg = long.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("cells"),
            F.count_if(cls == "numeric").alias("numeric"),
            F.count_if(cls == "missing").alias("missing"),
            F.count_if(cls == "unparseable").alias("unparseable"),
        )
        frames.append(agg.select(F.lit(spec.topic).alias("topic"), "column_name", "cells", "numeric", "missing", "unparseable"))
    return union_all(frames)


def measure_id_collisions(model) -> DataFrame:
    """Measure IDs reached from more than one distinct (topic, code, column)."""
    keys = model.measure_keys().distinct()
    return keys.groupBy("measure_id").agg(F.count(F.lit(1)).alias("sources")).where(F.col("sources") > 1)


def metric_column_discovery(extracts) -> DataFrame:
    """Role of every column of every fact source, from the layout rules (plan-time, from schemas)."""
    rows = [
        (spec.source_table, c, role)
        for spec, raw in extracts.sources()
        for c, role in column_roles(spec, column_names(raw))
    ]
    return extracts.spark.createDataFrame(rows, "source_table string, column_name string, role string")


def ownership_canonicalization(raw_directory_unscanned: DataFrame) -> DataFrame:
    """Each raw ownership spelling (before the scan tokens), its canonical label and listing count."""
    from vitalstar.functions.text import null_scan_tokens

    rows = distinct_rows(raw_directory_unscanned, ["hospital_ownership"])
    raw = F.col("hospital_ownership")
    return rows.groupBy(raw.alias("raw_value")).agg(F.count(F.lit(1)).alias("listings")).select(
        "raw_value", canonical_category(null_scan_tokens(F.col("raw_value"))).alias("canonical"), "listings")


def duplicate_listing_report(raw_directory: DataFrame) -> DataFrame:
    """Facilities listed more than once (as distinct rows) in the directory, with the kept line."""
    rows = distinct_rows(raw_directory, ["provider_number"])
    fid = canonical_id(F.col("provider_number"))
    return rows.groupBy(fid.alias("facility_id")).agg(
        F.count(F.lit(1)).alias("listings"), F.min("line_no").alias("kept_line_no")
    ).where(F.col("listings") > 1)


def name_conflict_detail(model) -> DataFrame:
    """The name each extract delivers, for facilities whose 2026 names conflict."""
    flagged = model.name_conflict_flags.where(F.col("has_name_conflict") == 1).select("facility_id")
    cands = model.entity_candidates.where(F.col("hospital_name").isNotNull())
    return cands.join(flagged, "facility_id", "left_semi").select("facility_id", "source_topic", "source_rank", "hospital_name")


def facility_id_normalization(extracts, tables: list[str]) -> DataFrame:
    """Every distinct raw facility ID spelling across the extracts and its canonical form."""
    frames = []
    for t in tables:
        raw = extracts.unscanned(t)
        col = "provider_number" if "provider_number" in column_names(raw) else "facility_id"
        frames.append(raw.where(F.col(col).isNotNull()).select(F.col(col).alias("raw_id"), F.lit(t).alias("_t")).distinct())
    ids = union_all(frames)
    return ids.groupBy("raw_id").agg(F.count_distinct("_t").cast("int").alias("source_tables")).select(
        "raw_id", canonical_id(F.col("raw_id")).alias("facility_id"), "source_tables")


def survivor_source_share(model, specs) -> DataFrame:
    """Candidates and survivors per 2026 source; counts are stacked and summed, with zeros for every source."""
    zeros = model.spark.createDataFrame(
        [(s.topic, 0, 0) for s in specs if s.is_current_era], "source_topic string, candidates long, survivors long")
    cand = model.entity_candidates.groupBy("source_topic").agg(F.count(F.lit(1)).alias("candidates")).select(
        "source_topic", "candidates", F.lit(0).cast("long").alias("survivors"))
    surv = model.entity_survivors.groupBy("source_topic").agg(F.count(F.lit(1)).alias("survivors")).select(
        "source_topic", F.lit(0).cast("long").alias("candidates"), "survivors")
    return union_all([zeros, cand, surv]).groupBy("source_topic").agg(
        F.sum("candidates").alias("candidates"), F.sum("survivors").alias("survivors"))


def late_row_report(extracts, lateness_hours: int = 24) -> DataFrame:
    """Per 2026 extract: first and last arrival, rows, and rows later than ``lateness_hours`` after the first.

    The first arrival of each extract is one number, fetched with a small
    aggregate job; the late-row count is then a second aggregate with a constant
    threshold, so no row is joined or moved.
    """
    sources = extracts.current_sources()
    micros = F.unix_micros(F.col("received_at"))
    firsts = run_jobs({spec.source_table: (lambda raw=raw: raw.agg(F.min(micros)).first()[0]) for spec, raw in sources})
    frames = []
    for spec, raw in sources:
        first = firsts[spec.source_table]
        threshold = None if first is None else first + lateness_hours * 3_600_000_000
        late = F.count_if(micros > F.lit(threshold)) if threshold is not None else F.lit(0)
        frames.append(raw.agg(
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.count(F.lit(1)).alias("rows"),
            late.cast("long").alias("late_rows"),
        ).select(F.lit(spec.source_table).alias("source_table"), "first_received_at", "last_received_at", "rows", "late_rows"))
    return union_all(frames)


def stale_parameter_check(catalog: DataFrame) -> DataFrame:
    """Whether each default measure, topic and year of the analyses exists in the catalog."""
    params = [
        ("state_ranking_vs_national", "measure", an.STATE_RANKING_MEASURE, "measure"),
        ("then_vs_now_change", "old_measure", an.THEN_MEASURE, "measure"),
        ("then_vs_now_change", "new_measure", an.NOW_MEASURE, "measure"),
        ("joint_worst_quartile", "measure_a", an.WORST_MEASURE_A, "measure"),
        ("joint_worst_quartile", "measure_b", an.WORST_MEASURE_B, "measure"),
        *[("ownership_outcome_pivot", f"selector_{i + 1}", s, "measure") for i, s in enumerate(an.COHORT_SELECTORS)],
        ("ownership_outcome_pivot", "topic", an.COHORT_TOPIC, "topic"),
        *[("penalty_vs_infections", f"measure_{i + 1}", m, "measure") for i, m in enumerate(an.PENALTY_MEASURES)],
        ("topic_coverage_by_state", "year", str(an.COVERAGE_YEAR), "year"),
    ]
    spark = catalog.sparkSession
    wanted = spark.createDataFrame(params, "analysis string, parameter string, value string, kind string")
    known = union_all([
        catalog.select(F.lit("measure").alias("kind"), F.col("measure_id").alias("value")),
        catalog.select(F.lit("topic").alias("kind"), F.col("topic").alias("value")),
        catalog.select(F.lit("year").alias("kind"), F.col("file_year").cast("string").alias("value")),
    ]).where(F.col("value").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    return wanted.join(known, ["kind", "value"], "left").select(
        "analysis", "parameter", "value", F.coalesce(F.col("_hit"), F.lit(False)).alias("found"))


def measure_name_search(catalog: DataFrame, pattern: str = "%death rate%") -> DataFrame:
    """Catalog rows whose name matches a LIKE pattern, ASCII letters compared without case."""
    from vitalstar.functions.text import ilike_ascii

    return catalog.where(ilike_ascii(F.col("measure_name"), pattern)).select("measure_id", "measure_name", "topic", "file_year")


def era_attribute_changes(model) -> DataFrame:
    """Attributes that differ between the 2011 directory row and the chosen 2026 row, per facility in both."""
    from vitalstar.operators.entities import ENTITY_ATTRIBUTES

    old = model.clean_directory.select("facility_id", *[F.col(c).alias(f"o_{c}") for c in ENTITY_ATTRIBUTES])
    new = model.entity_survivors.select("facility_id", *[F.col(c).alias(f"n_{c}") for c in ENTITY_ATTRIBUTES])
    pairs = F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(f"o_{c}").alias("old_value"), F.col(f"n_{c}").alias("new_value"))
        for c in ENTITY_ATTRIBUTES
    ])
    long = old.join(new, "facility_id").select("facility_id", F.inline(pairs))
    return long.where(F.col("old_value").isNotNull() & F.col("new_value").isNotNull()
                      & (F.col("old_value") != F.col("new_value")))
