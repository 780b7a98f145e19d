"""What rows that come late change in the model: a keyed comparison of two versions of its tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstar.operators.reshape import measure_ids_overlap, source_versions, union_all
from vitalstar.plans.audits import TABLE_KEYS
from vitalstar.plans.load import new_run_id
from vitalstar.plans.model import RawExtracts, StarModel
from vitalstar.session import run_jobs

CHANGES = ("added", "removed", "changed", "same")


class TimelyExtracts(RawExtracts):
    """The extracts without rows that came more than ``hours`` after the first of their extract; those without times are whole."""

    def __init__(self, extracts: RawExtracts, hours: int):
        super().__init__(extracts.spark, extracts.folder, extracts.specs, extracts.directory_table)
        timed = [s.source_table for s in extracts.specs if "received_at" in extracts.table(s.source_table).columns]
        firsts = run_jobs({n: (lambda n=n: extracts.table(n).agg(F.min("received_at").cast("double")).first()[0]) for n in timed})
        self._until = {n: t + dt.timedelta(hours=hours).total_seconds() for n, t in firsts.items() if t is not None}

    def table(self, name: str) -> DataFrame:
        return super().table(name).where(self.is_timely(name))

    def is_timely(self, name: str) -> Column:
        """Whether a row of an extract is one of those kept."""
        until = self._until.get(name)
        return F.lit(True) if until is None else F.col("received_at") <= F.timestamp_micros(F.lit(round(until * 1e6)))


def _change() -> Column:
    return (F.when(F.size("before") == 0, "added").when(F.size("after") == 0, "removed")
            .when(F.col("before") == F.col("after"), "same").otherwise("changed"))


def compare_tables(before: DataFrame, after: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``<keys>, before, after, change`` for every key without nulls of two versions of a table.

    ``before`` and ``after`` are the rows with that key, in a fixed order; two nulls are equal.
    One aggregation over both versions takes the place of an outer join.
    """
    def rows(df: DataFrame, version: int) -> DataFrame:
        return df.select(*keys, F.struct(*after.columns).alias("row"), F.lit(version).alias("version"))
    both = rows(before, 0).unionByName(rows(after, 1)).dropna(subset=list(keys))
    sides = [F.array_sort(F.collect_list(F.when(F.col("version") == v, F.col("row")))).alias(name) for v, name in enumerate(("before", "after"))]
    return both.groupBy(*keys).agg(*sides).withColumn("change", _change())


def compare_facts(timely: TimelyExtracts, extracts: RawExtracts) -> DataFrame:
    """What :func:`compare_tables` returns for the facts of the timely rows and of all rows.

    The facts of both versions come from the same rows, which are read and moved once.
    """
    sources = extracts.sources()
    versions = union_all([source_versions(spec, raw, timely.is_timely(spec.source_table)) for spec, raw in sources])
    if measure_ids_overlap(sources):
        versions = versions.groupBy(*TABLE_KEYS["hospital_measures"]).agg(
            *[F.array_sort(F.flatten(F.collect_list(c))).alias(c) for c in ("before", "after")])
    return versions.withColumn("change", _change())


def late_row_restatement(extracts: RawExtracts, target: str, hours: int = 24) -> DataFrame:
    """``(table_name, change, keys)`` between the model of the timely rows and that of all rows, zeros included.

    Every key that isn't the same is written with its rows before and after, to a folder
    for each table in a new one for this run below ``target``.
    """
    spark, folder = extracts.spark, f"{target.rstrip('/')}/{new_run_id()}"
    timely = TimelyExtracts(extracts, hours)
    first, final = StarModel(timely).tables(), StarModel(extracts).tables()

    def write(name: str) -> list:
        path = f"{folder}/{name}"
        compared = (compare_facts(timely, extracts) if name == "hospital_measures"
                    else compare_tables(first[name], final[name], TABLE_KEYS[name]))
        same = F.col("change") == "same"  # counted, but their rows aren't kept
        compared.withColumns({c: F.when(~same, F.col(c)) for c in ("before", "after")}).write.parquet(path)
        return spark.read.parquet(path).groupBy("change").count().collect()

    counts = run_jobs({name: (lambda name=name: write(name)) for name in TABLE_KEYS})
    rows = []
    for name, found in counts.items():
        known = {r["change"]: r["count"] for r in found}
        rows += [(name, change, known.get(change, 0)) for change in CHANGES]
    return spark.createDataFrame(rows, "table_name string, change string, keys bigint")
