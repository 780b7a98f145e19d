"""Load a delivery with faulty rows: set those aside with a reason and publish the rest.

Every distinct row of an extract has one outcome, the first that applies: ``no_facility``,
``no_code``, ``repeated_key``, ``unknown_facility`` or ``loaded``. The last but one depends on
which rows of the other extracts load, so these are settled first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstar.functions.text import canonical_id, null_scan_tokens, slugify
from vitalstar.operators.reshape import union_all
from vitalstar.plans import load
from vitalstar.plans.model import RawExtracts, StarModel
from vitalstar.session import run_jobs, stored, work_folder
from vitalstar.sources.manifest import LAYOUT_WIDE_DECLARED
from vitalstar.sources.raw import null_tokens_in_text

#: The report that holds the rows set aside.
QUARANTINE = "quarantine"
LOADED = "loaded"
DIRECTORY_ID = "provider_number"


class SettledExtracts(RawExtracts):
    """The loaded rows of extracts that were written with an outcome for each row."""

    may_repeat_rows = False

    def unscanned(self, name: str) -> DataFrame:
        return self.with_outcomes(name).where(F.col("outcome") == LOADED).drop("outcome")

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = null_tokens_in_text(self.unscanned(name))
        return self._frames[name]

    def with_outcomes(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def distinct_lines(rows: DataFrame) -> DataFrame:
    """The distinct ``rows``. Only those whose line number occurs again are compared, so the others aren't moved."""
    again = stored(rows.groupBy(F.col("line_no").alias("_line")).agg(F.count("*").alias("n")).where("n > 1").select("_line"), "repeated-lines")
    is_again = F.col("line_no").eqNullSafe(F.col("_line"))
    return rows.join(again, is_again, "left_anti").union(rows.join(again, is_again, "left_semi").distinct())


def row_outcomes(rows: DataFrame, id_column: str, code_column: str | None, unique: bool = True) -> DataFrame:
    """The distinct ``rows`` of an extract with their ``outcome``, as far as the extract alone decides it.

    With ``unique``, of rows with the same facility and code only the one with the smallest line number loads.
    """
    def cell(name: str):
        return null_scan_tokens(F.col(name))
    code = slugify(cell(code_column)) if code_column else F.lit("-")
    keyed = distinct_lines(rows).select("*", canonical_id(cell(id_column)).alias("_facility"), code.alias("_code"))
    faulty = (F.when(F.col("_facility").isNull(), "no_facility").when(F.coalesce("_code", F.lit("")) == "", "no_code"))
    keyed = keyed.withColumn("outcome", faulty)
    if unique:
        # Few keys have several lines; copies of a line don't matter here.
        lines = rows.select("line_no", canonical_id(cell(id_column)).alias("_facility"), code.alias("_code")).where("_facility is not null and _code != ''")
        first = stored(lines.groupBy("_facility", "_code").agg(F.min("line_no").alias("_first"), F.max("line_no").alias("_last"))
                       .where("_first < _last").drop("_last"), "repeated-keys")
        keyed = keyed.join(first, ["_facility", "_code"], "left")
        keyed = keyed.withColumn("outcome", F.coalesce("outcome", F.when(F.col("line_no") > F.col("_first"), "repeated_key")))
    return keyed.select(*rows.columns, F.coalesce("outcome", F.lit(LOADED)).alias("outcome"))


def settle_extracts(extracts: RawExtracts) -> SettledExtracts:
    """Write every extract of a delivery with the outcome of each row."""
    spark, folder = extracts.spark, work_folder(extracts.spark, "settled-extracts")
    settled = SettledExtracts(spark, folder, extracts.specs, extracts.directory_table)
    old = [s for s in extracts.specs if s.layout == LAYOUT_WIDE_DECLARED]
    jobs = {s.source_table: (s.id_column, s.code_column, True) for s in extracts.specs}
    jobs[extracts.directory_table] = (DIRECTORY_ID, None, False)

    def write(name: str) -> None:
        row_outcomes(extracts.unscanned(name), *jobs[name]).write.parquet(settled.path(name))

    others = [name for name in jobs if name not in {s.source_table for s in old}]
    run_jobs({name: (lambda name=name: write(name)) for name in others})
    ids = {s.source_table: s.id_column for s in extracts.specs} | {extracts.directory_table: DIRECTORY_ID}
    known = reduce(DataFrame.union, [settled.table(n).select(canonical_id(F.col(ids[n])).alias("_known")) for n in others]).distinct()
    for s in old:  # outcomes of facilities that no other extract describes have nothing to belong to
        rows = row_outcomes(extracts.unscanned(s.source_table), *jobs[s.source_table])
        joined = rows.join(known, canonical_id(null_scan_tokens(F.col(s.id_column))) == F.col("_known"), "left")
        unknown = (F.col("outcome") == LOADED) & F.col("_known").isNull()
        joined.withColumn("outcome", F.when(unknown, "unknown_facility").otherwise(F.col("outcome"))).drop("_known").write.parquet(
            settled.path(s.source_table))
    return settled


def load_with_quarantine(extracts: RawExtracts, root: str) -> DataFrame:
    """Publish the model of the rows that load together with those set aside; return ``source_table, outcome, rows``.

    The quarantine is the report ``quarantine`` of the run: whole rows as delivered, with
    ``source_table`` and ``outcome``, and null for columns that an extract doesn't have.
    """
    settled = settle_extracts(extracts)
    names = [extracts.directory_table, *(s.source_table for s in extracts.specs)]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                   [settled.with_outcomes(n).select(F.lit(n).alias("source_table"), "outcome", *[
                       c for c in settled.with_outcomes(n).columns if c != "outcome"]) for n in names])
    load.publish(StarModel(settled), root, {QUARANTINE: every.where(F.col("outcome") != LOADED)})
    return union_all([settled.with_outcomes(n).groupBy("outcome").agg(F.count("*").alias("rows"))
                      .select(F.lit(n).alias("source_table"), "outcome", "rows") for n in names])
