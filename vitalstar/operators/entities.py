"""Entity reconciliation: the 2011 directory, 2026 candidates, survivors and the merged dimension.

"First row" and "best row" choices are expressed as ``min_by``/``max_by``
aggregates rather than ranking windows: they combine map-side, so a facility with a
huge number of rows never lands in one task whole, and every choice is fixed by an
explicit ordering (line number, completeness, source rank), not by row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstar.functions.text import blank_to_null, canonical_category, canonical_id, yes_no_flag
from vitalstar.operators.reshape import _col, column_names, union_all
from vitalstar.sources.manifest import SourceSpec

ENTITY_ATTRIBUTES = ("hospital_name", "address", "city", "state", "zip_code", "county", "phone_number")

# How a 2026 extract names each entity attribute.
CURRENT_ERA_COLUMNS = {
    "hospital_name": "facility_name",
    "address": "address",
    "city": "city_town",
    "state": "state",
    "zip_code": "zip_code",
    "county": "county_parish",
    "phone_number": "telephone_number",
}

DIRECTORY_COLUMNS = (
    "facility_id", "hospital_name", "address", "city", "state", "zip_code", "county", "phone_number",
    "hospital_type", "hospital_ownership", "emergency_services",
)

HOSPITALS_SCHEMA = T.StructType([
    T.StructField("facility_id", T.StringType()),
    T.StructField("hospital_name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("hospital_type", T.StringType()),
    T.StructField("hospital_ownership", T.StringType()),
    T.StructField("emergency_services", T.IntegerType()),
    T.StructField("beds", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("in_2011_data", T.IntegerType()),
    T.StructField("in_2026_data", T.IntegerType()),
    T.StructField("has_name_conflict_2026", T.IntegerType()),
])


def first_row_per_key(df: DataFrame, key, order: str, columns: list[str]) -> DataFrame:
    """The whole row with the smallest ``order`` per ``key`` (a column or list of columns), as one partial aggregate."""
    keys = [key] if isinstance(key, str) else list(key)
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns])


def directory_listings(raw_directory: DataFrame) -> DataFrame:
    """Directory rows with every cell stripped and canonical IDs, before choosing one per facility."""
    d = raw_directory
    stripped = {c: blank_to_null(_col(d, c)) for c in column_names(d) if c != "line_no"}
    return d.select(
        F.col("line_no"),
        canonical_id(stripped.get("provider_number", F.lit(None).cast("string"))).alias("facility_id"),
        stripped.get("hospital_name", F.lit(None).cast("string")).alias("hospital_name"),
        stripped.get("address_1", F.lit(None).cast("string")).alias("address"),
        stripped.get("city", F.lit(None).cast("string")).alias("city"),
        stripped.get("state", F.lit(None).cast("string")).alias("state"),
        stripped.get("zip_code", F.lit(None).cast("string")).alias("zip_code"),
        F.upper(stripped.get("county", F.lit(None).cast("string"))).alias("county"),
        stripped.get("phone_number", F.lit(None).cast("string")).alias("phone_number"),
        stripped.get("hospital_type", F.lit(None).cast("string")).alias("hospital_type"),
        canonical_category(stripped.get("hospital_ownership", F.lit(None).cast("string"))).alias("hospital_ownership"),
        yes_no_flag(stripped.get("emergency_services", F.lit(None).cast("string"))).alias("emergency_services"),
    )


def clean_directory(raw_directory: DataFrame) -> DataFrame:
    """One row per canonical facility: the listing with the smallest line number wins."""
    listings = directory_listings(raw_directory)
    return first_row_per_key(listings, "facility_id", "line_no", list(DIRECTORY_COLUMNS[1:])).select(*DIRECTORY_COLUMNS)


def candidate_rows(spec: SourceSpec, raw: DataFrame, *keep: str) -> DataFrame:
    """The entity attributes that each row of a 2026 extract delivers, with the columns ``keep`` as they are."""
    return raw.select(
        *keep,
        F.lit(spec.topic).alias("source_topic"),
        F.lit(spec.source_rank).cast("int").alias("source_rank"),
        F.col("line_no"),
        canonical_id(_col(raw, spec.id_column)).alias("facility_id"),
        *[_col(raw, src).alias(attr) for attr, src in CURRENT_ERA_COLUMNS.items()],
    )


def entity_candidates(sources: list[tuple[SourceSpec, DataFrame]]) -> DataFrame:
    """One candidate row per facility and 2026 extract: the extract's first row for it by line number.

    The extracts are stacked first and reduced by a single aggregation, so all
    candidates come out of one shuffle; values are taken as delivered (scan tokens
    already null), without trimming.
    """
    rows = union_all([candidate_rows(spec, raw) for spec, raw in sources])
    firsts = first_row_per_key(rows, ["source_topic", "source_rank", "facility_id"], "line_no", list(ENTITY_ATTRIBUTES))
    return firsts.select("source_topic", "source_rank", "facility_id", *ENTITY_ATTRIBUTES)


def completeness_score(candidate: Column | None = None) -> Column:
    """How complete a candidate (a struct, or else the row) is: one point each for a known address and ZIP code."""
    address, zip_code = (F.col(c) if candidate is None else candidate[c] for c in ("address", "zip_code"))
    return address.isNotNull().cast("int") + zip_code.isNotNull().cast("int")


def survivors_and_conflicts(candidates: DataFrame) -> DataFrame:
    """Per facility: the most complete candidate (ties to the highest source rank) and its name count.

    Both come from one aggregation over the candidates. A facility has at most one
    candidate per extract, so the set of names collected per facility is bounded by
    the number of sources.
    """
    ranked = candidates.withColumn("_score", completeness_score())
    row = F.struct(F.col("source_topic"), *[F.col(c) for c in ENTITY_ATTRIBUTES])
    agg = ranked.groupBy("facility_id").agg(
        F.max_by(row, F.struct(F.col("_score"), F.col("source_rank"))).alias("_row"),
        F.size(F.collect_set("hospital_name")).cast("long").alias("distinct_names"),
    )
    return agg.select(
        "facility_id",
        *[F.col(f"_row.{c}").alias(c) for c in ("source_topic",) + ENTITY_ATTRIBUTES],
        "distinct_names",
        (F.col("distinct_names") > 1).cast("int").alias("has_name_conflict"),
    )


def new_side_of_extracts(sources: list[tuple[SourceSpec, DataFrame]]) -> DataFrame:
    """:func:`survivors_and_conflicts` of all :func:`entity_candidates`, straight from the extracts' rows.

    The candidates of a facility come out of one aggregation side by side, so they are moved once.
    """
    rows = union_all([candidate_rows(spec, raw) for spec, raw in sources])
    attributes = F.struct("source_topic", *ENTITY_ATTRIBUTES)
    found = rows.groupBy("facility_id").agg(*[
        F.min_by(F.struct(completeness_score().alias("score"), "source_rank", attributes.alias("row")),
                 F.when(F.col("source_topic") == spec.topic, F.col("line_no"))).alias(f"_c{i}") for i, (spec, _) in enumerate(sources)])
    best = found.select("facility_id", F.array_compact(F.array(*[f"_c{i}" for i in range(len(sources))])).alias("_all"))
    names = F.array_compact(F.array_distinct(F.transform("_all", lambda c: c["row"]["hospital_name"])))
    return best.select("facility_id", F.array_max("_all")["row"].alias("_row"), F.size(names).cast("long").alias("distinct_names")).select(
        "facility_id", "_row.*", "distinct_names", (F.col("distinct_names") > 1).cast("int").alias("has_name_conflict"))


def hospital_dimension(directory: DataFrame, new_side: DataFrame) -> DataFrame:
    """Full outer merge of the eras: the 2026 value wins, the 2011 value fills its nulls.

    ``new_side`` is the output of :func:`survivors_and_conflicts`. Presence flags
    come from markers on each side, not from any attribute being filled in.
    """
    old = directory.select(
        "facility_id",
        *[F.col(c).alias(f"old_{c}") for c in ENTITY_ATTRIBUTES],
        "hospital_type", "hospital_ownership", "emergency_services",
        F.lit(1).alias("_old"),
    )
    new = new_side.select(
        "facility_id",
        *[F.col(c).alias(f"new_{c}") for c in ENTITY_ATTRIBUTES],
        "has_name_conflict",
        F.lit(1).alias("_new"),
    )
    return merged_eras(old.join(new, "facility_id", "full_outer"))


def merged_eras(sides: DataFrame, *keep: str) -> DataFrame:
    """Dimension rows from both eras' attributes side by side (``old_*`` and ``new_*``), with the columns ``keep`` as they are."""
    return sides.select(
        "facility_id", *keep,
        *[F.coalesce(F.col(f"new_{c}"), F.col(f"old_{c}")).alias(c) for c in ENTITY_ATTRIBUTES],
        "hospital_type",
        "hospital_ownership",
        F.col("emergency_services").cast("int").alias("emergency_services"),
        F.lit(None).cast("double").alias("beds"),
        F.lit(None).cast("double").alias("lat"),
        F.lit(None).cast("double").alias("lon"),
        F.coalesce(F.col("_old"), F.lit(0)).cast("int").alias("in_2011_data"),
        F.coalesce(F.col("_new"), F.lit(0)).cast("int").alias("in_2026_data"),
        F.coalesce(F.col("has_name_conflict"), F.lit(0)).cast("int").alias("has_name_conflict_2026"),
    )
