"""Load jobs: validate the model, write it as typed Parquet tables and publish it as one unit.

Layout under a load root::

    <root>/runs/<run_id>/hospitals/            Parquet
    <root>/runs/<run_id>/measures/             Parquet
    <root>/runs/<run_id>/hospital_measures/    Parquet, partitioned by file_year,
                                               in stretches sorted by measure_id, facility_id
    <root>/runs/<run_id>/hac_payment_reduction/
    <root>/runs/<run_id>/_reports/             era overlap and fact null rate
    <root>/published/                          one JSON record per published run

A run is visible only once its record is appended to ``published``, which happens
after all four tables are written, so readers never see a mix of old and new
tables; a failed or stopped run leaves the previous publication in place, and a
rerun simply writes a new run. The record of a topic's refresh names the earlier runs
whose facts it shares, so those folders must be kept as long as it is read.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstar.operators.entities import HOSPITALS_SCHEMA
from vitalstar.operators.reshape import CATALOG_SCHEMA, FACT_SCHEMA, source_catalog, source_facts, union_all
from vitalstar.plans import audits
from vitalstar.plans.analyses import STANDARD_ANALYSES
from vitalstar.plans.model import DIRECTORY_TABLE, MODEL_TABLES, LoadedModel, RawExtracts, StarModel
from vitalstar.session import read_if_present, run_jobs, stored, work_folder
from vitalstar.sources.manifest import LAYOUT_WIDE_DISCOVERED, SourceSpec
from vitalstar.sources.raw import stage_csv, table_path, write_csv

FLAGS_COLUMNS = ("facility_id", "file_year", "payment_reduction")
TABLE_COLUMNS = {
    "hospitals": tuple(f.name for f in HOSPITALS_SCHEMA.fields),
    "measures": tuple(f.name for f in CATALOG_SCHEMA.fields),
    "hospital_measures": tuple(f.name for f in FACT_SCHEMA.fields),
    "hac_payment_reduction": FLAGS_COLUMNS,
}
TABLE_TYPES = {
    "hospitals": {f.name: f.dataType for f in HOSPITALS_SCHEMA.fields},
    "measures": {f.name: f.dataType for f in CATALOG_SCHEMA.fields},
    "hospital_measures": {f.name: f.dataType for f in FACT_SCHEMA.fields},
    "hac_payment_reduction": {"facility_id": "string", "file_year": "int", "payment_reduction": "string"},
}


#: The key of a fact, measure first, so that the facts of a measure lie together.
FACT_ORDER = ("measure_id", "facility_id")

#: A publish record. ``facts`` lists the runs that the facts come from: those of ``topic`` alone or, where that is
#: null, of all topics, without the measures that later runs ``replaced``. Null stands for the run's own facts.
RECORD_SCHEMA = "run_id string, published_at string, facts array<struct<run_id string, topic string, replaced array<string>>>"


class LoadValidationError(RuntimeError):
    """The model failed a key, reference or required-column check; nothing was published."""


def typed(name: str, df: DataFrame) -> DataFrame:
    """A model table in its published column order and types."""
    types = TABLE_TYPES[name]
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in TABLE_COLUMNS[name]])


def validate(tables: dict[str, DataFrame]) -> None:
    """Raise :class:`LoadValidationError` if any check fails.

    All violations are written to the shared work folder, outside the load location;
    the error says where and how many there are of each kind in each table.
    """
    pk = audits.primary_key_violations(tables)
    orphans = audits.orphan_facts(tables, stored(audits.unknown_facilities(tables), "unknown-facilities"))
    nulls = audits.not_null_violations(tables).where(F.col("null_rows") > 0)
    checks = {"duplicate keys": pk, "orphan rows": orphans, "null required values": nulls}
    spark = pk.sparkSession
    folder = work_folder(spark, "load-violations")

    def write(label: str) -> list:
        path = f"{folder}/{label.replace(' ', '-')}"
        checks[label].write.parquet(path)
        table = F.col("child_table" if label == "orphan rows" else "table_name").alias("table_name")
        return spark.read.parquet(path).groupBy(table).count().orderBy("table_name").collect()

    found = run_jobs({label: (lambda label=label: write(label)) for label in checks})
    problems = [f"{label} in {r['table_name']}: {r['count']}" for label in checks for r in found[label]]
    if problems:
        raise LoadValidationError(f"the model failed validation and was not written; {'; '.join(problems)}; all are listed in {folder}")


def validated_tables(model, in_order: bool = True) -> dict[str, DataFrame]:
    """The four typed model tables, stored, after they pass validation.

    Each table is computed once into the shared work folder (not the load location), so
    validation and the later writes read the same rows, and a lost executor does not
    recompute the model from the extracts. Facts are stored in the order of their key,
    in which they are also published. Without ``in_order`` they stay as the extracts
    yield them, where that is possible, and need not be sorted.
    """
    tables = {name: typed(name, df) for name, df in model.tables().items()}
    marked = model.marked_facts() if not in_order and isinstance(model, StarModel) else None
    tables["hospital_measures"] = audits.laid_out_by_key(tables["hospital_measures"], FACT_ORDER) if marked is None else marked
    tables = run_jobs({name: (lambda name=name, df=df: stored(df, f"load-{name}")) for name, df in tables.items()})
    validate(tables)
    return {name: df.drop(audits.REPEATED) for name, df in tables.items()}


def write_by_year(facts: DataFrame, path: str) -> None:
    """Write stored facts as they lie, partitioned by ``file_year``. Each year is copied by itself, which needs no sort."""
    years = [r[0] for r in facts.select("file_year").distinct().collect()]
    if not years:
        facts.write.parquet(path)
    run_jobs({y: (lambda y=y: facts.where(F.col("file_year") == y).drop("file_year").write.parquet(f"{path}/file_year={y}")) for y in years})


def sorted_facts(facts: DataFrame) -> DataFrame:
    """Facts laid out for pruning: range-partitioned and sorted by year, measure and facility.

    Range partitioning on the full key keeps tasks even when one measure holds a
    large share of the rows, and each written file covers a narrow range of
    measure IDs, so a filter on measure_id skips most files and row groups.
    """
    order = ["file_year", "measure_id", "facility_id"]
    return facts.repartitionByRange(*order).sortWithinPartitions(*order)


def new_run_id() -> str:
    """An ID that sorts by time and is unique."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def write_run(spark: SparkSession, root: str, tables: dict[str, DataFrame], reports: dict[str, DataFrame] | None = None,
              topic: str | None = None, shared: list[tuple] = ()) -> str:
    """Write the four tables and any reports to a new run folder, then publish it; return the run ID.

    If the facts are those of one ``topic``, ``shared`` lists the runs that have the others.
    """
    run_id = new_run_id()
    run_dir = f"{root.rstrip('/')}/runs/{run_id}"
    def write(name: str) -> None:
        df = tables[name]
        if name == "hospital_measures":
            write_by_year(df, f"{run_dir}/{name}")
        else:
            df.write.mode("error").parquet(f"{run_dir}/{name}")

    run_jobs({name: (lambda name=name: write(name)) for name in MODEL_TABLES})
    for name, df in (reports or {}).items():
        df.write.mode("error").parquet(f"{run_dir}/_reports/{name}")
    announce(spark, root, run_id, [*shared, (run_id, topic, [])] if topic else None)
    return run_id


def announce(spark: SparkSession, root: str, run_id: str, facts: list[tuple] | None = None) -> None:
    """Make a run that is written in full visible to readers."""
    record = spark.createDataFrame([(run_id, _dt.datetime.now(_dt.timezone.utc).isoformat(), facts)], RECORD_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/published")


def _records(spark: SparkSession, root: str) -> DataFrame | None:
    return read_if_present(lambda: spark.read.schema(RECORD_SCHEMA).json(f"{root.rstrip('/')}/published"))


def fact_runs(spark: SparkSession, root: str, run_id: str) -> list[tuple]:
    """``(run_id, topic, replaced)`` of every run that holds facts of a published one."""
    records = _records(spark, root)
    row = None if records is None else records.where(F.col("run_id") == run_id).select("facts").first()
    return [tuple(r) for r in row[0]] if row and row[0] else [(run_id, None, [])]


def _published_facts(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    def part(run: str, _topic: str | None, replaced: list[str]) -> DataFrame:
        facts = spark.read.schema(FACT_SCHEMA).parquet(f"{root.rstrip('/')}/runs/{run}/hospital_measures")
        return typed("hospital_measures", facts.where(~F.col("measure_id").isin(replaced)) if replaced else facts)
    return union_all([part(*run) for run in fact_runs(spark, root, run_id)])


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The most recent published run ID under a load root, or None."""
    records = _records(spark, root)
    if records is None:
        return None
    row = records.agg(F.max("run_id")).first()
    return None if row is None else row[0]


def read_published(spark: SparkSession, root: str, run_id: str | None = None) -> LoadedModel:
    """The four tables of the latest (or a given) published run."""
    run_id = run_id or latest_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no published load under {root}")
    run_dir = f"{root.rstrip('/')}/runs/{run_id}"
    tables = {name: typed(name, spark.read.parquet(f"{run_dir}/{name}")) for name in MODEL_TABLES if name != "hospital_measures"}
    tables["hospital_measures"] = _published_facts(spark, root, run_id)
    return LoadedModel(tables)


def read_report(spark: SparkSession, root: str, name: str, run_id: str | None = None) -> DataFrame:
    """A report that was published with the latest (or a given) run."""
    run_id = run_id or latest_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no published load under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/runs/{run_id}/_reports/{name}")


def publish(model, root: str, reports: dict[str, DataFrame] | None = None) -> str:
    """Validate, write and publish the model; return the run ID.

    The era overlap, the fact null rate and any further ``reports`` are written next to
    the tables and become visible with them.
    """
    tables = validated_tables(model)
    return write_run(model.spark, root, tables, {
        "era_overlap": audits.era_overlap_summary(tables["hospitals"]),
        "fact_null_rate": audits.fact_null_rate(tables["hospital_measures"], tables["measures"]),
        **(reports or {}),
    })


def build_star_schema(model, root: str) -> DataFrame:
    """Publish the model and return rows per written table."""
    return audits.table_row_counts(read_published(model.spark, root, publish(model, root)).tables())


def load_csv_delivery(spark: SparkSession, csv_folder: str, specs: list[SourceSpec], root: str) -> DataFrame:
    """Load a delivery of CSV files and publish it like any other; return rows and filled cells per table.

    ``csv_folder`` holds one ``<table>.csv`` file or folder per extract, with the original
    headers. ``specs`` is the source manifest.
    """
    staged = work_folder(spark, "csv-delivery")
    names = {DIRECTORY_TABLE, *(s.source_table for s in specs)}
    run_jobs({n: (lambda n=n: stage_csv(spark, f"{csv_folder.rstrip('/')}/{n}.csv", table_path(staged, n))) for n in sorted(names)})
    run_id = publish(StarModel(RawExtracts(spark, staged, specs)), root)
    return filled_cells(read_published(spark, root, run_id).tables())


def filled_cells(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and non-null cells of each table."""
    def count(name: str, df: DataFrame) -> DataFrame:
        filled = sum((F.count(c) for c in df.columns), F.lit(0))
        return df.agg(F.count("*").alias("row_count"), filled.cast("long").alias("filled_cells")).select(
            F.lit(name).alias("table_name"), "row_count", "filled_cells")
    return union_all([count(name, df) for name, df in tables.items()])


def publish_and_analyse(model, root: str) -> DataFrame:
    """Publish the model, answer the standard analyses from what was published, and count their rows.

    The answers come from a session of their own that knows only the location and the run,
    so they agree with each other even if another load publishes meanwhile. Each is written to
    ``<root>/analyses/<name>``, replacing the one before.
    """
    run_id = publish(model, root)
    reader = model.spark.newSession()
    published = read_published(reader, root, run_id)

    def answer(name: str) -> int:
        path = f"{root.rstrip('/')}/analyses/{name}"
        STANDARD_ANALYSES[name](published).write.mode("overwrite").parquet(path)
        return reader.read.parquet(path).count()

    rows = run_jobs({name: (lambda name=name: answer(name)) for name in STANDARD_ANALYSES})
    return model.spark.createDataFrame(list(rows.items()), "analysis string, row_count bigint")


def export_clean_csv(model, out_dir: str) -> DataFrame:
    """Write the validated model tables as headered CSV folders, replacing earlier exports."""
    spark = model.spark
    tables = validated_tables(model, in_order=False)
    def export(name: str) -> int:
        write_csv(tables[name], f"{out_dir.rstrip('/')}/{name}", mode="overwrite")
        return tables[name].count()

    counts = run_jobs({name: (lambda name=name: export(name)) for name in MODEL_TABLES})
    return spark.createDataFrame([(name, counts[name]) for name in MODEL_TABLES], "table_name string, row_count bigint")


def topic_refresh(model_root: str, extracts, topic: str) -> DataFrame:
    """Replace one topic's facts and catalog rows in the published model and publish the result.

    Facts of other topics are shared with the runs that wrote them: only this topic's are
    written and checked. Catalog rows of other topics are carried over unchanged. The entity
    dimension is taken anew from the extracts, as they may hold facilities that the model
    lacks; facilities that only the model has stay. Payment flags are replaced with the
    topic that delivers them. What is new passes the same gate as a full load; since no facility and
    no other topic's measure goes, shared facts keep what they refer to.
    Returns the fact and catalog rows of the topic before and after.
    """
    spark = extracts.spark
    base = latest_run(spark, model_root)
    current = read_published(spark, model_root, base)
    spec = extracts.spec(topic)
    raw = extracts.table(spec.source_table)
    old_ids = [r[0] for r in current.measure_catalog.where(F.col("topic") == topic).select("measure_id").collect()]
    catalog = current.measure_catalog.where(F.col("topic") != topic).unionByName(typed("measures", source_catalog(spec, raw)))
    before = _topic_counts(current, topic, "before")
    before_rows = before.collect()
    fresh = StarModel(extracts)
    hospitals = typed("hospitals", fresh.hospital_dimension)
    gone = current.hospital_dimension.join(hospitals.select("facility_id"), "facility_id", "left_anti")
    has_flags = spec.layout == LAYOUT_WIDE_DISCOVERED
    refreshed = LoadedModel({
        "hospitals": hospitals.unionByName(typed("hospitals", gone)),
        "measures": catalog,
        "hospital_measures": source_facts(spec, raw),
        "hac_payment_reduction": fresh.payment_reduction_flags if has_flags else current.payment_reduction_flags,
    })
    tables = validated_tables(refreshed)
    shared = [(run, only, sorted({*replaced, *old_ids}) if only is None else replaced)
              for run, only, replaced in fact_runs(spark, model_root, base) if only != topic]
    run_id = write_run(spark, model_root, tables, topic=topic, shared=shared)
    after = _topic_counts(read_published(spark, model_root, run_id), topic, "after")
    return spark.createDataFrame(before_rows, before.schema).unionByName(after)


def _topic_counts(model: LoadedModel, topic: str, stage: str) -> DataFrame:
    ids = model.measure_catalog.where(F.col("topic") == topic).select("measure_id")
    facts = model.fact_table.join(ids, "measure_id", "left_semi").agg(F.count(F.lit(1)).alias("fact_rows"))
    cat = ids.agg(F.count(F.lit(1)).alias("catalog_rows"))
    return facts.unionByName(cat, allowMissingColumns=True).agg(
        F.max("fact_rows").alias("fact_rows"), F.max("catalog_rows").alias("catalog_rows")
    ).select(F.lit(topic).alias("topic"), F.lit(stage).alias("stage"), "fact_rows", "catalog_rows")
