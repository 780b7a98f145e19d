"""The star model as lazy DataFrames, built from a folder of raw extracts.

``StarModel`` wires the manifest, the scans and the operators together. Nothing
runs until a caller acts on a frame; each property is a plan that Catalyst prunes
to the columns and sources the caller uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstar.functions.text import canonical_id
from vitalstar.operators import entities as ent
from vitalstar.operators.reshape import (
    column_names,
    distinct_rows,
    marked_facts,
    measure_ids_overlap,
    source_catalog,
    source_facts,
    source_key_sums,
    source_measure_keys,
    union_all,
)
from vitalstar.sources.manifest import LAYOUT_WIDE_DISCOVERED, MANIFEST_TABLE, SourceSpec, read_manifest
from vitalstar.sources.raw import scan_extract, table_path, trim_headers

DIRECTORY_TABLE = "hospital_directory"
FLAG_COLUMN = "payment_reduction"
MODEL_TABLES = ("hospitals", "measures", "hospital_measures", "hac_payment_reduction")


class RawExtracts:
    """The raw extracts of one delivery: a folder of ``<table>.parquet`` files plus its manifest."""

    #: Whether rows may have been sent again; extracts without copies save the step that removes them.
    may_repeat_rows = True

    def __init__(self, spark: SparkSession, folder: str, specs: list[SourceSpec] | None = None,
                 directory_table: str = DIRECTORY_TABLE):
        self.spark = spark
        self.folder = folder
        self.specs = specs if specs is not None else read_manifest(spark, table_path(folder, MANIFEST_TABLE))
        self.directory_table = directory_table
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """A raw extract with scan tokens as nulls."""
        if name not in self._frames:
            self._frames[name] = scan_extract(self.spark, table_path(self.folder, name))
        return self._frames[name]

    def unscanned(self, name: str) -> DataFrame:
        """A raw extract exactly as stored, scan tokens included (for audits of raw spellings)."""
        return trim_headers(self.spark.read.parquet(table_path(self.folder, name)))

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def sources(self) -> list[tuple[SourceSpec, DataFrame]]:
        return [(s, self.table(s.source_table)) for s in self.specs]

    def current_sources(self) -> list[tuple[SourceSpec, DataFrame]]:
        return [(s, df) for s, df in self.sources() if s.is_current_era]

    def spec(self, topic: str) -> SourceSpec:
        for s in self.specs:
            if s.topic == topic:
                return s
        raise KeyError(f"topic {topic!r} is not in the manifest")

    def directory(self) -> DataFrame:
        return self.table(self.directory_table)


def payment_reduction_flags(sources: list[tuple[SourceSpec, DataFrame]]) -> DataFrame:
    """The categorical flag of the wide penalty extract, one row per (distinct) input row.

    The year is the source's year, not the extract's fiscal year; the text is kept
    as delivered apart from the scan tokens.
    """
    frames = [
        distinct_rows(raw, [spec.id_column, FLAG_COLUMN]).select(
            canonical_id(F.col(spec.id_column)).alias("facility_id"),
            F.lit(spec.file_year).cast("int").alias("file_year"),
            F.col(FLAG_COLUMN).alias("payment_reduction"),
        )
        for spec, raw in sources
        if spec.layout == LAYOUT_WIDE_DISCOVERED and FLAG_COLUMN in column_names(raw)
    ]
    if not frames:
        raise ValueError("no wide source carries a payment_reduction column")
    return union_all(frames)


def added_up(sums: DataFrame) -> DataFrame:
    """Sums of facts with one row for each key."""
    totals = ("fact_rows", "value_sum", "value_count")
    return sums.groupBy(*[c for c in sums.columns if c not in totals]).agg(*[F.sum(c).alias(c) for c in totals])


class StarModel:
    """Facts, catalog, entities and flags of one delivery of raw extracts."""

    def __init__(self, extracts: RawExtracts):
        self.extracts = extracts
        self.spark = extracts.spark

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "StarModel":
        return cls(RawExtracts(spark, folder))

    # -- facts and catalog -------------------------------------------------
    def facts(self, with_topic: bool = False) -> DataFrame:
        """The long fact table over every source in the manifest."""
        return union_all([source_facts(s, df, with_topic=with_topic, collapse_copies=self.extracts.may_repeat_rows)
                          for s, df in self.extracts.sources()])

    def marked_facts(self) -> DataFrame | None:
        """The fact table with :data:`~vitalstar.operators.reshape.REPEATED`, or None if extracts can share a measure ID."""
        sources = self.extracts.sources()
        if measure_ids_overlap(sources):
            return None
        return union_all([marked_facts(s, df, self.extracts.may_repeat_rows) for s, df in sources])

    def fact_lines(self) -> DataFrame:
        """The fact table with the ``topic`` and ``line_no`` of each fact; rows that were sent again repeat theirs.

        Where these don't tell copies from other facts, it is the plain fact table, without copies.
        """
        sources = self.extracts.sources()
        if measure_ids_overlap(sources) or any("line_no" not in column_names(df) for _, df in sources):
            return self.facts()
        return union_all([source_facts(s, df, with_topic=True, collapse_copies=False, with_line=True) for s, df in sources])

    def facts_for(self, measure_ids, with_topic: bool = False) -> DataFrame:
        """Facts of the given measure IDs only; other sources, columns and codes are never read."""
        only = set(measure_ids)
        frames = [source_facts(s, df, with_topic=with_topic, only=only) for s, df in self.extracts.sources()]
        return union_all(frames)

    def facts_for_topic(self, topic: str) -> DataFrame:
        spec = self.extracts.spec(topic)
        return source_facts(spec, self.extracts.table(spec.source_table))

    def facts_in_year(self, year: int, with_topic: bool = False) -> DataFrame:
        """Facts of the sources of one year; other sources are not read."""
        frames = [source_facts(s, df, with_topic=with_topic) for s, df in self.extracts.sources() if s.file_year == year]
        if not frames:
            return self.facts_for([], with_topic=with_topic)
        return union_all(frames)

    def facts_in_topic(self, topic: str) -> DataFrame:
        """Facts of one topic, read from its own extract only."""
        spec = self.extracts.spec(topic)
        return source_facts(spec, self.extracts.table(spec.source_table))

    def measure_year(self, measure_id: str) -> int | None:
        """The year of a measure ID, from the source whose naming rule produces it."""
        from vitalstar.sources.layouts import DECLARED_METRICS

        for s in self.extracts.specs:
            if s.layout == "wide_declared" and measure_id in {mid for _, mid, _ in DECLARED_METRICS}:
                return s.file_year
            if s.layout != "wide_declared" and measure_id.startswith(s.topic_key + "__"):
                return s.file_year
        return None

    @cached_property
    def fact_table(self) -> DataFrame:
        return self.facts()

    def key_sums(self, attributes: DataFrame | None = None) -> DataFrame:
        """:func:`source_key_sums` over every source. Only a null measure ID can have several rows for a facility."""
        sources = self.extracts.sources()
        sums = union_all([source_key_sums(s, df, attributes, self.extracts.may_repeat_rows) for s, df in sources])
        return added_up(sums) if measure_ids_overlap(sources) else sums

    @cached_property
    def measure_catalog(self) -> DataFrame:
        return union_all([source_catalog(s, df) for s, df in self.extracts.sources()])

    def measure_keys(self) -> DataFrame:
        """Every (topic, raw code, column) that becomes a measure, with the ID it becomes."""
        return union_all([source_measure_keys(s, df) for s, df in self.extracts.sources()])

    # -- entities ----------------------------------------------------------
    @cached_property
    def clean_directory(self) -> DataFrame:
        return ent.clean_directory(self.extracts.directory())

    @cached_property
    def entity_candidates(self) -> DataFrame:
        return ent.entity_candidates(self.extracts.current_sources())

    @cached_property
    def new_side(self) -> DataFrame:
        return ent.new_side_of_extracts(self.extracts.current_sources())

    @cached_property
    def entity_survivors(self) -> DataFrame:
        return self.new_side.select("facility_id", "source_topic", *ent.ENTITY_ATTRIBUTES)

    @cached_property
    def name_conflict_flags(self) -> DataFrame:
        return self.new_side.select("facility_id", "distinct_names", "has_name_conflict")

    @cached_property
    def hospital_dimension(self) -> DataFrame:
        return ent.hospital_dimension(self.clean_directory, self.new_side)

    @cached_property
    def payment_reduction_flags(self) -> DataFrame:
        return payment_reduction_flags(self.extracts.sources())

    def tables(self) -> dict[str, DataFrame]:
        """The four model tables under their published names."""
        return {
            "hospitals": self.hospital_dimension,
            "measures": self.measure_catalog,
            "hospital_measures": self.fact_table,
            "hac_payment_reduction": self.payment_reduction_flags,
        }


class LoadedModel:
    """The four model tables read back from a published load, with the same accessors."""

    def __init__(self, tables: dict[str, DataFrame]):
        self._t = tables
        self.spark = next(iter(tables.values())).sparkSession

    @property
    def hospital_dimension(self) -> DataFrame:
        return self._t["hospitals"]

    @property
    def measure_catalog(self) -> DataFrame:
        return self._t["measures"]

    @property
    def fact_table(self) -> DataFrame:
        return self._t["hospital_measures"]

    @property
    def payment_reduction_flags(self) -> DataFrame:
        return self._t["hac_payment_reduction"]

    def key_sums(self, attributes: DataFrame | None = None) -> DataFrame:
        """``fact_rows, value_sum, value_count`` of each facility and measure, with the ``attributes`` of facilities that have any."""
        sums = added_up(self.fact_table.select("facility_id", "measure_id", F.lit(1).alias("fact_rows"), F.col("value").alias("value_sum"),
                                               F.col("value").isNotNull().cast("int").alias("value_count")))
        return sums if attributes is None else sums.join(attributes, "facility_id")

    def facts_for(self, measure_ids, with_topic: bool = False) -> DataFrame:
        facts = self.fact_table.where(F.col("measure_id").isin(*sorted(set(measure_ids))))
        if with_topic:
            facts = facts.join(self.measure_catalog.select("measure_id", "topic"), "measure_id")
        return facts

    def facts_in_year(self, year: int, with_topic: bool = False) -> DataFrame:
        """Facts of one year; ``file_year`` is the partition column, so other years are not read."""
        facts = self.fact_table.where(F.col("file_year") == year)
        if with_topic:
            facts = facts.join(self.measure_catalog.select("measure_id", "topic"), "measure_id")
        return facts

    def facts_in_topic(self, topic: str) -> DataFrame:
        """Facts of one topic. Its few measure IDs become a filter of the scan, which skips the files of other measures."""
        ids = self.measure_catalog.where(F.col("topic") == topic).select("measure_id").distinct().collect()
        return self.fact_table.where(F.col("measure_id").isin([r[0] for r in ids]))

    def measure_year(self, measure_id: str) -> int | None:
        row = self.measure_catalog.where(F.col("measure_id") == measure_id).select("file_year").first()
        return None if row is None else int(row[0])

    def fact_lines(self) -> DataFrame:
        return self.fact_table

    def facts(self, with_topic: bool = False) -> DataFrame:
        if with_topic:
            return self.fact_table.join(self.measure_catalog.select("measure_id", "topic"), "measure_id")
        return self.fact_table

    def tables(self) -> dict[str, DataFrame]:
        return dict(self._t)
