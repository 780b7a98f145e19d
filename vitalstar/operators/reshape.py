"""Reshape each source layout into long fact rows and measure catalog rows.

All four layouts end as ``(facility_id, measure_id, file_year, value)``. The
unpivot is a single ``Expand`` per extract: no shuffle, no Python, and null cells
are kept as fact rows so completeness audits can count them.
"""

from __future__ import annotations

import weakref
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstar.functions.text import canonical_id, parse_measure, slug_text, slugify
from vitalstar.sources.layouts import DECLARED_METRICS, metric_columns
from vitalstar.sources.manifest import (
    LAYOUT_LONG_CODED,
    LAYOUT_LONG_SCORE,
    LAYOUT_WIDE_DECLARED,
    LAYOUT_WIDE_DISCOVERED,
    SourceSpec,
)

FACT_SCHEMA = T.StructType([
    T.StructField("facility_id", T.StringType()),
    T.StructField("measure_id", T.StringType()),
    T.StructField("file_year", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("measure_id", T.StringType()),
    T.StructField("measure_name", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("file_year", T.IntegerType()),
])

#: Marks facts whose key other facts may have too.
REPEATED = "key_is_repeated"

_COLUMNS: "weakref.WeakKeyDictionary[DataFrame, tuple[str, ...]]" = weakref.WeakKeyDictionary()


def column_names(df: DataFrame) -> tuple[str, ...]:
    """Column names of a frame, fetched from the JVM once per frame object."""
    names = _COLUMNS.get(df)
    if names is None:
        names = _COLUMNS[df] = tuple(df.columns)
    return names


def _col(df: DataFrame, name: str) -> Column:
    """The column if the extract has it, else a typed null."""
    return F.col(f"`{name}`") if name in column_names(df) else F.lit(None).cast("string")


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Collapse re-sent rows over the columns a step needs.

    A re-sent row repeats an earlier row exactly, line number included, so a
    distinct over the projected columns plus ``line_no`` removes copies and nothing
    else. Projecting first lets the scan read only those columns, and grouping on
    whole rows (rather than keeping the first row per line number) stays in a hash
    aggregate with map-side combining.
    """
    if columns is not None:
        keep = (["line_no"] if "line_no" in column_names(df) else []) + [c for c in columns if c != "line_no"]
        df = df.select(*[_col(df, c).alias(c) for c in dict.fromkeys(keep)])
    return df.distinct()


def _melt(base: DataFrame, ids: list[str], metrics: list[str]) -> DataFrame:
    """Unpivot ``metrics`` into (metric, raw) rows, keeping nulls."""
    return base.unpivot(ids, metrics, "metric", "raw")


def _lookup(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def _wanted_metrics(spec: SourceSpec, metrics: list[str], only: set[str] | None):
    """Metric columns and code slugs that can produce one of the measure IDs in ``only``.

    Returns ``(metrics, slugs)``; ``slugs`` is None when every code may contribute.
    Worked out from names when the plan is built, so a query that needs a few
    measures reads only their columns and drops other codes before the unpivot.
    """
    if only is None:
        return metrics, None
    prefix = spec.topic_key + "__"
    if spec.layout == LAYOUT_WIDE_DECLARED:
        return [c for c, mid, _ in DECLARED_METRICS if mid in only], None
    if spec.layout == LAYOUT_WIDE_DISCOVERED:
        return [c for c in metrics if prefix + slug_text(c) in only], None
    keep, slugs = [], set()
    for m in metrics:
        is_primary = spec.layout == LAYOUT_LONG_SCORE and m == spec.primary_metric
        suffix = "" if is_primary else "__" + slug_text(m)
        hits = [mid[len(prefix):len(mid) - len(suffix)] for mid in only
                if mid.startswith(prefix) and mid.endswith(suffix) and len(mid) > len(prefix) + len(suffix)]
        if hits:
            keep.append(m)
            slugs.update(hits)
    return keep, slugs


def _id_columns(spec: SourceSpec) -> list[str]:
    """What tells the cleaned rows of an extract apart: the facility and, in long layouts, the code."""
    return ["facility_id", "code_slug"] if spec.layout in (LAYOUT_LONG_SCORE, LAYOUT_LONG_CODED) else ["facility_id"]


def _cleaned_rows(spec: SourceSpec, raw: DataFrame, metrics: list[str], keep: dict[str, Column]) -> DataFrame:
    """``keep``, then :func:`_id_columns`, then each metric as a double, named ``_v0``, ``_v1`` and so on."""
    ids = {"facility_id": spec.id_column, "code_slug": spec.code_column}
    clean = {"facility_id": canonical_id, "code_slug": slugify}
    return raw.select(*[c.alias(name) for name, c in keep.items()],
                      *[clean[c](_col(raw, ids[c])).alias(c) for c in _id_columns(spec)],
                      *[parse_measure(_col(raw, m)).alias(f"_v{i}") for i, m in enumerate(metrics)])


def _line(raw: DataFrame) -> dict[str, Column]:
    return {"line_no": F.col("line_no")} if "line_no" in column_names(raw) else {}


def _metric_ids(spec: SourceSpec, metrics: list[str]) -> list[str]:
    """The measure ID of each metric or, in long layouts, what follows the code in it."""
    if spec.layout == LAYOUT_WIDE_DECLARED:
        ids = {c: mid for c, mid, _ in DECLARED_METRICS}
        return [ids[m] for m in metrics]
    if spec.layout == LAYOUT_WIDE_DISCOVERED:
        return [f"{spec.topic_key}__{slug_text(m)}" for m in metrics]
    primary = spec.primary_metric if spec.layout == LAYOUT_LONG_SCORE else None
    return ["" if m == primary else "__" + slug_text(m) for m in metrics]


def _measure_rows(spec: SourceSpec, rows: DataFrame, metrics: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """``facility_id, measure_id, file_year, value`` and ``keep``, one row for each ``_v`` column of ``rows``."""
    ids, values = _id_columns(spec), [f"_v{i}" for i in range(len(metrics))]
    long = _melt(rows.select(*ids, *keep, *values), [*ids, *keep], values)
    measure_id = F.element_at(_lookup(dict(zip(values, _metric_ids(spec, metrics)))), F.col("metric"))
    if "code_slug" in ids:
        measure_id = F.concat(F.lit(spec.topic_key + "__"), F.col("code_slug"), measure_id)
    return long.select("facility_id", measure_id.alias("measure_id"), F.lit(spec.file_year).cast("int").alias("file_year"),
                       F.col("raw").alias("value"), *keep)


def source_facts(spec: SourceSpec, raw: DataFrame, with_topic: bool = False, only: set[str] | None = None,
                 collapse_copies: bool = True, with_line: bool = False) -> DataFrame:
    """Fact rows of one extract under its layout.

    ``with_topic`` adds the source topic, which lets audits group by topic without
    joining the catalog. ``only`` limits the output to the given measure IDs; the
    limit is applied to columns and codes before re-sent rows are collapsed, so
    the shuffle carries only what the caller needs. ``collapse_copies=False`` is
    for inputs already free of copies, such as a deduplicated stream. ``with_line`` adds ``line_no``.
    """
    metrics, slugs = _wanted_metrics(spec, metric_columns(spec, column_names(raw)), only)
    if not metrics:
        return _empty_facts(raw.sparkSession, with_topic)
    df = raw
    if slugs is not None:
        df = df.where(slugify(_col(df, spec.code_column)).isin(*sorted(slugs)))
    # Clean before collapsing copies: the shuffle then carries six-character IDs,
    # code slugs and doubles instead of raw text. Copies stay equal after cleaning.
    df = _cleaned_rows(spec, df, metrics, _line(df) if collapse_copies or with_line else {})
    result = _measure_rows(spec, df.distinct() if collapse_copies else df, metrics, ("line_no",) if with_line else ())
    if with_topic:
        result = result.withColumn("topic", F.lit(spec.topic))
    if only is not None:
        result = result.where(F.col("measure_id").isin(*sorted(only)))
    return result


def marked_facts(spec: SourceSpec, raw: DataFrame, collapse_copies: bool = True) -> DataFrame:
    """:func:`source_facts` with :data:`REPEATED`, the rows of a facility together.

    Copies and repeated keys are both found among whole rows, so an extract is moved once and
    its facts, several for each row, are not moved at all. Facts without a measure ID are
    always marked, as any two columns can yield one for the same facility.
    """
    metrics = metric_columns(spec, column_names(raw))
    ids = _id_columns(spec)
    rows = _cleaned_rows(spec, raw, metrics, _line(raw)).repartition("facility_id")
    if collapse_copies:
        rows = rows.distinct()
    several = F.count(F.lit(1)).over(Window.partitionBy(*ids)) > 1
    marked = rows.withColumn(REPEATED, several | F.col(ids[-1]).isNull())
    return _measure_rows(spec, marked, metrics, (REPEATED,))


def measure_ids_overlap(sources: list[tuple[SourceSpec, DataFrame]]) -> bool:
    """Whether two extracts, or two columns of one, can have facts with the same measure ID.

    A slug holds no double underscore, so what follows the topic in an ID has only one reading as code and column.
    """
    starts = sorted("LEGACY2011_" if s.layout == LAYOUT_WIDE_DECLARED else f"{s.topic_key}__" for s, _ in sources)
    columns = [_metric_ids(s, metric_columns(s, column_names(raw))) for s, raw in sources]
    return any(b.startswith(a) for a, b in zip(starts, starts[1:])) or any(len(set(c)) < len(c) for c in columns)


def source_key_sums(spec: SourceSpec, raw: DataFrame, attributes: DataFrame | None = None, collapse_copies: bool = True) -> DataFrame:
    """``facility_id, measure_id, fact_rows, value_sum, value_count`` for each key of an extract's facts.

    Rows are added up by facility and code with their metrics side by side, so only one entry
    is held for all the facts of a row. ``attributes`` of facilities are joined in the same form;
    facts of other facilities are then left out.
    """
    metrics = metric_columns(spec, column_names(raw))
    ids, keep = _id_columns(spec), ("fact_rows",)
    rows = _cleaned_rows(spec, raw, metrics, _line(raw))
    if collapse_copies:
        rows = rows.distinct()
    if attributes is not None:
        rows = rows.where("facility_id is not null")
    values = [f"_v{i}" for i in range(len(metrics))]
    sums = rows.groupBy(*ids).agg(F.count(F.lit(1)).alias("fact_rows"), *[
        F.struct(F.sum(v).alias("sum"), F.count(v).alias("count")).alias(v) for v in values])
    if attributes is not None:
        sums = sums.join(attributes, "facility_id")
        keep += tuple(c for c in column_names(attributes) if c != "facility_id")
    long = _measure_rows(spec, sums, metrics, keep)
    return long.select("facility_id", "measure_id", *keep, F.col("value.sum").alias("value_sum"), F.col("value.count").alias("value_count"))


def source_versions(spec: SourceSpec, raw: DataFrame, is_early: Column) -> DataFrame:
    """``facility_id, measure_id, before, after``: the facts of each key from the early rows of an extract, and from all.

    Rows are moved once, with their metrics side by side. Keys with a null part are left out.
    """
    metrics = metric_columns(spec, column_names(raw))
    ids, values = _id_columns(spec), [f"_v{i}" for i in range(len(metrics))]
    rows = _cleaned_rows(spec, raw, metrics, {"_early": F.coalesce(is_early, F.lit(False)), **_line(raw)}).dropna(subset=ids)
    once = rows.repartition(*ids).groupBy(*[c for c in rows.columns if c != "_early"]).agg(F.max("_early").alias("_early"))
    cells = once.groupBy(*ids).agg(*[F.collect_list(F.struct("_early", F.col(v).alias("value"))).alias(v) for v in values])
    long = _measure_rows(spec, cells, metrics)

    def facts(found: Column) -> Column:
        return F.array_sort(F.transform(found, lambda x: F.struct(
            "facility_id", "measure_id", "file_year", x["value"].alias("value"))))
    return long.select("facility_id", "measure_id", facts(F.filter("value", lambda x: x["_early"])).alias("before"), facts(F.col("value")).alias("after"))


def _empty_facts(spark: SparkSession, with_topic: bool) -> DataFrame:
    cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields]
    if with_topic:
        cols.append(F.lit(None).cast("string").alias("topic"))
    return spark.range(0).select(*cols)


def source_catalog(spec: SourceSpec, raw: DataFrame) -> DataFrame:
    """Catalog rows for the measures one extract generates.

    Long layouts group by the raw code (a partial aggregate, so a hot code costs
    nothing extra) and expand the result by metric column; wide layouts list their
    measures from the column names, even when the extract has no rows.
    """
    spark = raw.sparkSession
    prefix = spec.topic_key + "__"
    metrics = metric_columns(spec, column_names(raw))
    topic, year = F.lit(spec.topic), F.lit(spec.file_year).cast("int")

    if spec.layout in (LAYOUT_WIDE_DECLARED, LAYOUT_WIDE_DISCOVERED):
        if spec.layout == LAYOUT_WIDE_DECLARED:
            names = {mid: name for _, mid, name in DECLARED_METRICS}
        else:
            names = {prefix + slug_text(c): c for c in reversed(metrics)}  # the first column names a shared ID
        return spark.createDataFrame([(mid, name, spec.topic, spec.file_year) for mid, name in names.items()], CATALOG_SCHEMA)

    code = _col(raw, spec.code_column)
    if spec.layout == LAYOUT_LONG_SCORE:
        # The least line per code is a hash aggregate over two narrow columns; only those lines' names are then read.
        lines = raw.where(code.isNotNull()).groupBy(code.alias("code")).agg(F.min("line_no").alias("line"))
        names = raw.select(F.col("line_no").alias("line"), code.alias("code"), _col(raw, "measure_name").alias("first_name"))
        firsts = names.join(lines, ["line", "code"])
        name = F.coalesce(F.col("first_name"), F.col("code"))
        variants = [
            F.struct(
                F.lit("" if m == spec.primary_metric else "__" + slug_text(m)).alias("suffix"),
                F.lit(None).cast("string").alias("label") if m == spec.primary_metric else F.lit(f" ({m})").alias("label"),
            )
            for m in metrics
        ]
        expanded = firsts.select("code", "line", name.alias("base_name"), F.inline(F.array(*variants)))
        label = F.concat(F.col("base_name"), F.coalesce(F.col("label"), F.lit("")))
    else:
        codes = raw.where(code.isNotNull()).groupBy(code.alias("code")).agg(F.min("line_no").alias("line"))
        variants = [F.struct(F.lit("__" + slug_text(m)).alias("suffix"), F.lit(f" ({m})").alias("label")) for m in metrics]
        expanded = codes.select("code", "line", F.inline(F.array(*variants)))
        label = F.concat(F.col("code"), F.col("label"))
    # Codes that differ only in punctuation share an ID; the one that comes first in the file names it.
    return (
        expanded.groupBy(F.concat(F.lit(prefix), slugify(F.col("code")), F.col("suffix")).alias("measure_id"))
        .agg(F.min_by(label, F.struct("line", "code")).alias("measure_name"))
        .select("measure_id", "measure_name", topic.alias("topic"), year.alias("file_year"))
    )


def source_measure_keys(spec: SourceSpec, raw: DataFrame) -> DataFrame:
    """(topic, code, column, measure_id) for every distinct source that becomes a measure.

    Wide layouts have no code; their column alone names the measure.
    """
    prefix = spec.topic_key + "__"
    metrics = metric_columns(spec, column_names(raw))
    spark = raw.sparkSession
    schema = "topic string, code string, column_name string, measure_id string"
    if spec.layout == LAYOUT_WIDE_DECLARED:
        return spark.createDataFrame([(spec.topic, None, c, mid) for c, mid, _ in DECLARED_METRICS], schema)
    if spec.layout == LAYOUT_WIDE_DISCOVERED:
        return spark.createDataFrame([(spec.topic, None, c, prefix + slug_text(c)) for c in metrics], schema)
    code = _col(raw, spec.code_column)
    codes = raw.where(code.isNotNull()).select(code.alias("code")).distinct()
    variants = [
        F.struct(
            F.lit(m).alias("column_name"),
            F.lit("" if (spec.layout == LAYOUT_LONG_SCORE and m == spec.primary_metric) else "__" + slug_text(m)).alias("suffix"),
        )
        for m in metrics
    ]
    return codes.select("code", F.inline(F.array(*variants))).select(
        F.lit(spec.topic).alias("topic"),
        "code",
        "column_name",
        F.concat(F.lit(prefix), slugify(F.col("code")), F.col("suffix")).alias("measure_id"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)
