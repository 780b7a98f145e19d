"""Named jobs, each a function of ``(spark, folder)`` where ``folder`` holds the raw extracts.

These are the entry points a scheduler or notebook calls. Each builds the model
plan from the extracts in ``folder`` and returns a DataFrame; jobs that write
(loads, exports, streams) put their output under the session's shared
checkpoint folder, or where ``target`` says, and return what they wrote.
"""

from __future__ import annotations

import hashlib
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstar.operators import column_roles, correlations, reliability
from vitalstar.operators.entities import ENTITY_ATTRIBUTES
from vitalstar.plans import analyses as an
from vitalstar.plans import audits
from vitalstar.plans import history, load, quarantine, restatement
from vitalstar.plans.model import RawExtracts, StarModel
from vitalstar.session import run_jobs, work_folder
from vitalstar.sources.manifest import (
    LAYOUT_LONG_CODED,
    LAYOUT_LONG_SCORE,
    LAYOUT_WIDE_DECLARED,
    LAYOUT_WIDE_DISCOVERED,
    MANIFEST_TABLE,
    read_manifest,
)
from vitalstar.sources.raw import read_csv_text, restore_types, scan_extract, table_path, write_csv
from vitalstar.operators.reshape import source_facts, union_all

RAW_EXTRACTS = (
    "hospital_directory", "legacy_outcomes", "complication_scores", "infection_scores", "timely_care",
    "spending_scores", "readmission_program", "penalty_program",
)


def _model(spark: SparkSession, folder: str) -> StarModel:
    """The model as a lazy plan: a job reads only the extracts, columns and measures that it needs, as they are now."""
    return StarModel.from_folder(spark, folder)


def _layout_facts(spark: SparkSession, folder: str, layouts: tuple[str, ...]) -> DataFrame:
    ex = RawExtracts(spark, folder)
    return union_all([source_facts(s, df) for s, df in ex.sources() if s.layout in layouts])


def _target(spark: SparkSession, folder: str, kind: str, target: str | None) -> str:
    """``target``, or a place in the warehouse that every session finds again for the same delivery."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:10]
    return target or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/vitalstar/{kind}-{tag}"


# -- model tables ---------------------------------------------------------------
def fact_table(spark, folder):
    """Long fact table of every source: one nullable value per facility and measure, missing cells kept."""
    return _model(spark, folder).fact_table


def measure_catalog(spark, folder):
    """Generated measure catalog: ID, display name, topic and year of every measure a source produces."""
    return _model(spark, folder).measure_catalog


def hospital_dimension(spark, folder):
    """Entity dimension: 2026 survivor attributes over 2011 directory values, era flags and name-conflict flag."""
    return _model(spark, folder).hospital_dimension


def payment_reduction_flags(spark, folder):
    """The penalty extract's payment-reduction flag per facility, kept out of the numeric facts."""
    return _model(spark, folder).payment_reduction_flags


def clean_directory(spark, folder):
    """The 2011 directory cleaned to one row per canonical facility (first listing by line number)."""
    return _model(spark, folder).clean_directory


def legacy_outcome_facts(spark, folder):
    """Facts of the six declared 2011 rate columns, one per row and column."""
    return _layout_facts(spark, folder, (LAYOUT_WIDE_DECLARED,))


def long_score_facts(spark, folder):
    """Facts of the extracts keyed by measure code: the score under the bare code, other metrics suffixed."""
    return _layout_facts(spark, folder, (LAYOUT_LONG_SCORE,))


def readmission_facts(spark, folder):
    """Facts of the extract coded by measure name: five suffixed metrics per row."""
    return _layout_facts(spark, folder, (LAYOUT_LONG_CODED,))


def penalty_wide_facts(spark, folder):
    """Facts of every discovered metric column of the wide penalty extract."""
    return _layout_facts(spark, folder, (LAYOUT_WIDE_DISCOVERED,))


def entity_candidates(spark, folder):
    """One candidate entity row per facility and 2026 extract (its first row), for survivorship."""
    return _model(spark, folder).entity_candidates


def entity_survivors(spark, folder):
    """Per facility, the most complete 2026 candidate (ties to the later source)."""
    return _model(spark, folder).entity_survivors


def name_conflict_flags(spark, folder):
    """Per facility, the number of distinct 2026 names and whether they conflict."""
    return _model(spark, folder).name_conflict_flags


# -- analyses ---------------------------------------------------------------------
def state_ranking_vs_national(spark, folder):
    """States ranked by mean value of one measure against the national mean."""
    return an.state_ranking_vs_national(_model(spark, folder))


def then_vs_now_change(spark, folder):
    """Facilities with the largest increase from a 2011 measure to its 2026 counterpart."""
    return an.then_vs_now_change(_model(spark, folder))


def joint_worst_quartile(spark, folder):
    """Facilities in the worst quartile of two measures at once."""
    return an.joint_worst_quartile(_model(spark, folder))


def ownership_outcome_pivot(spark, folder):
    """Mean outcomes of four measures per ownership cohort in one topic."""
    return an.ownership_outcome_pivot(_model(spark, folder))


def completeness_by_topic(spark, folder):
    """Share of fact rows without a value, per topic and year."""
    return an.completeness_by_topic(_model(spark, folder))


def penalty_vs_infections(spark, folder):
    """Mean infection ratios of penalised and other facilities, by flag value."""
    return an.penalty_vs_infections(_model(spark, folder))


def name_conflict_audit(spark, folder):
    """Facilities whose 2026 extracts disagree on the name."""
    return an.name_conflict_audit(_model(spark, folder))


def topic_coverage_by_state(spark, folder):
    """States whose facilities report in the most topics of one year."""
    return an.topic_coverage_by_state(_model(spark, folder))


def all_measures_state_ranking(spark, folder):
    """The state ranking against the national mean for every measure at once."""
    return an.all_measures_state_ranking(_model(spark, folder))


def state_measure_means(spark, folder):
    """Per state and measure: fact rows, reporting facilities and mean value."""
    return an.state_measure_means(_model(spark, folder))


def facility_topic_coverage(spark, folder):
    """Per facility, the number of topics of one year it reports a value in."""
    return an.facility_topic_coverage(_model(spark, folder))


def facility_measure_pivot(spark, folder):
    """Wide scorecard: one row per facility with chosen measures as columns."""
    return an.facility_measure_pivot(_model(spark, folder))


def era_change_by_condition(spark, folder):
    """Then-versus-now death-rate change for every facility and shared condition."""
    return an.era_change_by_condition(_model(spark, folder))


def measure_value_summary(spark, folder):
    """Per measure: fact rows, reported values, range and mean."""
    return an.measure_value_summary(_model(spark, folder))


def facility_reporting_rate(spark, folder):
    """Per facility: fact rows, rows with a value and the share, to find poor reporters."""
    return an.facility_reporting_rate(_model(spark, folder))


def penalty_flag_by_state(spark, folder):
    """Facilities per state and payment-reduction flag value."""
    return an.penalty_flag_by_state(_model(spark, folder))


def state_topic_completeness(spark, folder):
    """Missing-data share per state and topic."""
    return an.state_topic_completeness(_model(spark, folder))


def measure_value_buckets(spark, folder):
    """Every reported value with its position and quartile bucket within its measure."""
    return an.measure_value_buckets(_model(spark, folder))


def facility_measure_percentile(spark, folder):
    """Every reported value with its percentile rank within its measure; the highest value has 0."""
    return an.facility_measure_percentile(_model(spark, folder))


def pooled_infection_ratios(spark, folder):
    """Observed over predicted infections, pooled over each state and over the nation."""
    return an.pooled_infection_ratios(_model(spark, folder))


def attribute_effects(spark, folder, name_pattern: str = "%"):
    """Share of each measure's variance that lies between the groups of each facility attribute."""
    return an.attribute_effects(_model(spark, folder), name_pattern=name_pattern)


def approx_measure_quartile_cuts(spark, folder):
    """Approximate quartile cut points of every measure."""
    return an.approx_measure_quartile_cuts(_model(spark, folder))


def approx_reporting_facilities(spark, folder):
    """Approximate distinct reporting facilities per topic, with exact fact rows."""
    return an.approx_reporting_facilities(_model(spark, folder))


def state_era_change(spark, folder):
    """Per state and condition, the mean then-versus-now change and facilities counted."""
    return an.state_era_change(_model(spark, folder))


def measure_top_facilities(spark, folder):
    """Per measure, the ten facilities with the highest values."""
    return an.measure_top_facilities(_model(spark, folder))


def measure_correlations(spark, folder):
    """Pearson's correlation of every pair of measures over the facilities that report both."""
    return correlations.measure_correlations(_model(spark, folder).fact_table)


def measure_outliers(spark, folder, limit: float = 2.5):
    """Facts far from their measure's median, in units of the median distance from it."""
    return an.measure_outliers(_model(spark, folder), limit)


def successor_candidates(spark, folder):
    """For each facility of 2011 alone, the most similarly named new one in its state."""
    return an.successor_candidates(_model(spark, folder))


def facility_star_ratings(spark, folder):
    """One to five stars per facility for deaths, infections and readmissions together."""
    return an.facility_star_ratings(_model(spark, folder))


# -- audits -----------------------------------------------------------------------
def primary_key_violations(spark, folder):
    """Key values held by more than one row in the would-be model tables."""
    model = _model(spark, folder)
    return audits.primary_key_violations(model.tables(), model.key_sums())


def orphan_facts(spark, folder):
    """Fact and flag rows whose facility or measure is missing from the dimensions."""
    return audits.orphan_facts(_model(spark, folder).tables())


def not_null_violations(spark, folder):
    """Null counts of every required model column."""
    return audits.not_null_violations(_model(spark, folder).tables())


def era_overlap_summary(spark, folder):
    """Facilities in total, in each era and in both."""
    return audits.era_overlap_summary(_model(spark, folder).hospital_dimension)


def fact_null_rate(spark, folder):
    """Measures, fact rows, null values and null share of the fact table."""
    m = _model(spark, folder)
    return audits.fact_null_rate(m.fact_table, m.measure_catalog)


def table_row_counts(spark, folder):
    """Rows of each model table."""
    return audits.table_row_counts(_model(spark, folder).tables())


def source_profile(spark, folder):
    """Per fact source: facilities, distinct codes and metric columns."""
    return audits.source_profile(RawExtracts(spark, folder))


def repeated_row_report(spark, folder):
    """Input rows, distinct rows and re-sent copies per raw extract."""
    return audits.repeated_row_report(RawExtracts(spark, folder), list(RAW_EXTRACTS))


def unparseable_value_report(spark, folder):
    """Per metric column: numeric, missing and unparseable cells."""
    return audits.unparseable_value_report(RawExtracts(spark, folder))


def measure_id_collisions(spark, folder):
    """Measure IDs reached from more than one source code or column."""
    return audits.measure_id_collisions(_model(spark, folder))


def metric_column_discovery(spark, folder):
    """Role of every column of every fact source under the layout rules."""
    return audits.metric_column_discovery(RawExtracts(spark, folder))


def ownership_canonicalization(spark, folder):
    """Each raw ownership spelling, its canonical label and listing count."""
    ex = RawExtracts(spark, folder)
    return audits.ownership_canonicalization(ex.unscanned(ex.directory_table))


def duplicate_listing_report(spark, folder):
    """Facilities listed more than once in the 2011 directory, and the kept listing."""
    return audits.duplicate_listing_report(RawExtracts(spark, folder).directory())


def name_conflict_detail(spark, folder):
    """The name each 2026 extract delivers, for facilities with a name conflict."""
    return audits.name_conflict_detail(_model(spark, folder))


def facility_id_normalization(spark, folder):
    """Every raw facility ID spelling and its canonical six-character form."""
    return audits.facility_id_normalization(RawExtracts(spark, folder), list(RAW_EXTRACTS))


def survivor_source_share(spark, folder):
    """Candidates and survivors per 2026 source extract."""
    m = _model(spark, folder)
    return audits.survivor_source_share(m, m.extracts.specs)


def era_attribute_changes(spark, folder):
    """Entity attributes that differ between the 2011 directory and the 2026 survivor."""
    return audits.era_attribute_changes(_model(spark, folder))


def source_reliability(spark, folder, target: str | None = None):
    """How often each 2026 extract is right on each attribute where extracts overlap; the values that won go to ``target``."""
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ENTITY_ATTRIBUTES])
    claims = (_model(spark, folder).entity_candidates.where("facility_id is not null")
              .select(F.col("facility_id").alias("subject"), F.col("source_topic").alias("source"), F.col("source_rank").alias("rank"), F.inline(pairs))
              .where("value is not null"))
    settled = reliability.settle_claims(claims, f"{_target(spark, folder, 'reliability', target)}/{load.new_run_id()}")
    return settled.withColumnRenamed("source", "source_topic")


def extract_keys(spark, folder, max_columns: int = 3):
    """The smallest sets of columns that identify a row, for each extract that has any."""
    work = work_folder(spark, "extract-keys")
    extracts = {t: spark.read.parquet(table_path(folder, t)) for t in RAW_EXTRACTS}
    found = run_jobs({t: (lambda t=t: column_roles.smallest_keys(extracts[t], f"{work}/{t}", max_columns)) for t in RAW_EXTRACTS}, len(RAW_EXTRACTS))
    rows = [(t, ", ".join(key), len(key)) for t, keys in found.items() for key in keys]
    return spark.createDataFrame(rows, "source_table string, key_columns string, size int")


def joinable_columns(spark, folder, min_share: float = 0.8):
    """Columns of two extracts by which they can be joined: most values of one occur in the other."""
    return column_roles.joinable_columns({t: spark.read.parquet(table_path(folder, t)) for t in RAW_EXTRACTS}, min_share)


def late_row_report(spark, folder):
    """Per 2026 extract: first and last arrival and rows later than a day after the first."""
    return audits.late_row_report(RawExtracts(spark, folder))


def stale_parameter_check(spark, folder):
    """Whether the analyses' default measures, topic and year exist in the catalog."""
    return audits.stale_parameter_check(_model(spark, folder).measure_catalog)


def measure_name_search(spark, folder, pattern: str = "%death rate%"):
    """Catalog rows whose name matches a LIKE pattern, ASCII case ignored."""
    return audits.measure_name_search(_model(spark, folder).measure_catalog, pattern)


def state_ranking_intervals(spark, folder):
    """The state ranking with the middle 90% of each state's ranks over redraws of its facilities."""
    return an.state_ranking_intervals(_model(spark, folder))


def matched_penalty_comparison(spark, folder, target: str | None = None):
    """Infection ratios of penalised facilities and of unpenalised ones of the same type and similar size; all pairs go to ``target``."""
    path = f"{_target(spark, folder, 'matched-pairs', target)}/{load.new_run_id()}"
    an.matched_penalty_pairs(_model(spark, folder)).write.parquet(path)
    return an.matched_penalty_comparison(spark.read.parquet(path))


# -- sources and sinks ------------------------------------------------------------
def raw_extract_scan(spark, folder, table: str = "timely_care"):
    """A raw extract as text with the scan tokens turned into nulls."""
    return scan_extract(spark, table_path(folder, table))


def csv_extract_roundtrip(spark, folder, table: str = "timely_care"):
    """Write an extract as headered CSV, read it back as text and restore its types."""
    raw = spark.read.parquet(table_path(folder, table))
    out = work_folder(spark, f"csv-{table}")
    write_csv(raw, out)
    back = read_csv_text(spark, out, columns=raw.columns)
    return restore_types(back, raw.schema)


def build_star_schema(spark, folder, target: str | None = None):
    """Validate the model, write its four tables and publish them as one run under ``target``."""
    return load.build_star_schema(_model(spark, folder), _target(spark, folder, "star", target))


def load_with_quarantine(spark, folder, target: str | None = None):
    """Publish the model of all rows that can be loaded, with the others in a quarantine beside it."""
    return quarantine.load_with_quarantine(RawExtracts(spark, folder), _target(spark, folder, "star", target))


def late_row_restatement(spark, folder, target: str | None = None):
    """Keys of each model table that rows later than a day add, remove or change; their values go to ``target``."""
    return restatement.late_row_restatement(RawExtracts(spark, folder), _target(spark, folder, "restatement", target))


def hospital_history(spark, folder, target: str | None = None):
    """Publish every state that the hospital dimension had while the 2026 extracts arrived, with the period of each."""
    return history.publish_history(_model(spark, folder), _target(spark, folder, "history", target))


def publish_and_analyse(spark, folder, target: str | None = None):
    """Publish the model under ``target`` and answer the standard analyses from the published tables."""
    return load.publish_and_analyse(_model(spark, folder), _target(spark, folder, "star", target))


def load_csv_delivery(spark, folder, target: str | None = None):
    """Load a delivery of ``<table>.csv`` files with their original headers and publish it under ``target``."""
    specs = read_manifest(spark, table_path(folder, MANIFEST_TABLE))
    return load.load_csv_delivery(spark, folder, specs, _target(spark, folder, "star", target))


def export_clean_csv(spark, folder, target: str | None = None):
    """Write the validated model tables as headered CSV folders under ``target``, replacing an earlier export."""
    return load.export_clean_csv(_model(spark, folder), _target(spark, folder, "export", target))


def topic_refresh(spark, folder, topic: str = "Timely_and_Effective_Care", target: str | None = None):
    """Publish a load under ``target``, then refresh one topic from its extract in the same folder."""
    root = _target(spark, folder, "star", target)
    model = _model(spark, folder)
    load.build_star_schema(model, root)
    return load.topic_refresh(root, model.extracts, topic)


def preview_tables(spark, folder, rows: int = 5):
    """The first rows of each model table by key, as JSON text, for browsing."""
    tables = _model(spark, folder).tables()
    frames = []
    for name, keys in audits.TABLE_KEYS.items():
        df = tables[name]
        top = df.orderBy(*keys).limit(rows)
        frames.append(top.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*df.columns)).alias("row_json")))
    return union_all(frames)


def saved_analysis_sql(name: str) -> str:
    """Text of a saved Spark SQL analysis shipped with the package."""
    return resources.files("vitalstar.plans").joinpath("saved", f"{name}.sql").read_text()


def run_saved_analysis(spark, folder, sql_text: str | None = None, args: dict | None = None):
    """Run a saved SQL analysis against the four model tables registered as temporary views."""
    tables = _model(spark, folder).tables()
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql_text or saved_analysis_sql("completeness_by_topic"), args=args)


# -- streams ----------------------------------------------------------------------
# Each keeps its progress and its output under ``target`` and resumes there when it is
# called again; without one it starts afresh in the shared work folder.
def _landing(spark, folder):
    """The folder's 2026 extracts as landing sources for the stream jobs."""
    from vitalstar.streaming.ingest import LandingSource

    ex = RawExtracts(spark, folder)
    return [
        LandingSource(spec, ex.path(spec.source_table), spark.read.parquet(ex.path(spec.source_table)).schema)
        for spec in ex.specs if spec.is_current_era
    ]


def streaming_fact_ingest(spark, folder, target: str | None = None):
    """Ingest the 2026 extracts as streams into the 2026 facts; returns the facts written."""
    from vitalstar.streaming.ingest import ingest_facts

    out = target or work_folder(spark, "stream-facts")
    ingest_facts(spark, _landing(spark, folder), f"{out}/hospital_measures", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/hospital_measures").select("facility_id", "measure_id",
                                                                  F.col("file_year").cast("int"), "value")


def streaming_completeness_monitor(spark, folder, target: str | None = None):
    """Running missing-data audit of the 2026 topics; returns the final counts."""
    from vitalstar.streaming.ingest import completeness_result, monitor_completeness

    out = target or work_folder(spark, "stream-completeness")
    monitor_completeness(spark, _landing(spark, folder), f"{out}/result", f"{out}/_checkpoint")
    return completeness_result(spark, f"{out}/result")


def receipt_counts_by_hour(spark, folder, target: str | None = None):
    """Rows and distinct facilities per 2026 extract and UTC hour of arrival."""
    from vitalstar.streaming.ingest import monitor_receipts, receipts_result

    out = target or work_folder(spark, "stream-receipts")
    monitor_receipts(spark, _landing(spark, folder), f"{out}/result", f"{out}/_checkpoint")
    return receipts_result(spark, f"{out}/result")


def watermarked_receipt_counts(spark, folder, target: str | None = None):
    """Hourly arrival counts in bounded state, dropping rows later than a one-hour watermark."""
    from vitalstar.streaming.ingest import watermarked_receipts

    out = target or work_folder(spark, "stream-watermarked")
    watermarked_receipts(spark, _landing(spark, folder), f"{out}/result", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/result")


def missing_extract_alerts(spark, folder, target: str | None = None):
    """Facilities that arrived in one 2026 extract but not in another within a day."""
    from vitalstar.streaming import alerts

    out, landing = target or work_folder(spark, "stream-alerts"), _landing(spark, folder)
    alerts.track_arrivals(spark, landing, f"{out}/result", f"{out}/_checkpoint")
    return alerts.missing_extract_alerts(spark, f"{out}/result", [s.spec.source_table for s in landing])
