"""The hospital dimension at every moment since the first extract arrived, as a published table.

Each row of the history holds from ``valid_from`` until ``valid_to``; nulls there mean since before
any 2026 row and until now. A moment's dimension is a filter of that table, so an analysis
can be repeated as of any moment without the extracts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstar.operators import entities as ent
from vitalstar.operators.reshape import union_all
from vitalstar.plans import load
from vitalstar.plans.model import StarModel

#: Columns of the dimension that no extract fills.
UNFILLED = ("beds", "lat", "lon")
TABLE = "hospital_history"


def hospital_periods(model: StarModel) -> DataFrame:
    """One row per facility and unbroken period in which its dimension row stays equal.

    At any moment the candidate of an extract is its row with the smallest line number so
    far, so a running minimum per extract gives all of a facility's states in one pass over its rows.
    Rows without a facility ID are left out.
    """
    sources = model.extracts.current_sources()
    arrivals = union_all([ent.candidate_rows(spec, raw, "received_at") for spec, raw in sources])
    listed = model.clean_directory.select("facility_id", F.struct(*ent.DIRECTORY_COLUMNS[1:]).alias("listing"))
    events = (arrivals.select("facility_id", "received_at", "source_topic", F.struct("line_no", "source_rank", *ent.ENTITY_ATTRIBUTES).alias("candidate"))
              .unionByName(listed, allowMissingColumns=True).where("facility_id is not null"))

    in_order = Window.partitionBy("facility_id").orderBy(F.col("received_at").asc_nulls_first())
    so_far = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    firsts = [F.min(F.when(F.col("source_topic") == spec.topic, F.col("candidate"))).over(so_far) for spec, _ in sources]
    states = events.select("facility_id", "received_at", F.first("listing", ignorenulls=True).over(so_far).alias("listing"),
                           F.filter(F.array(*firsts), lambda c: c.isNotNull()).alias("candidates"))
    best = F.array_max(F.transform("candidates", lambda c: F.struct(ent.completeness_score(c).alias("score"), c["source_rank"].alias("rank"), c.alias("row"))))
    names = F.array_distinct(F.filter(F.transform("candidates", lambda c: c["hospital_name"]), lambda n: n.isNotNull()))
    sides = states.withColumn("best", best["row"]).select(
        "facility_id", "received_at",
        *[F.col(f"listing.{c}").alias(f"old_{c}") for c in ent.ENTITY_ATTRIBUTES],
        *[F.col(f"listing.{c}").alias(c) for c in ("hospital_type", "hospital_ownership", "emergency_services")],
        *[F.col(f"best.{c}").alias(f"new_{c}") for c in ent.ENTITY_ATTRIBUTES],
        (F.size(names) > 1).cast("int").alias("has_name_conflict"),
        F.when(F.col("listing").isNotNull(), 1).alias("_old"), F.when(F.size("candidates") > 0, 1).alias("_new"))
    rows = ent.merged_eras(sides, "received_at").drop(*UNFILLED)
    kept = [c for c in rows.columns if c not in ("facility_id", "received_at")]
    row = F.struct(*kept)
    begun = rows.withColumn("before", F.lag(row).over(in_order)).where(~row.eqNullSafe(F.col("before")))
    return begun.select("facility_id", F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_order).alias("valid_to"), *kept)


def publish_history(model: StarModel, root: str) -> DataFrame:
    """Write the history as a new run under ``root``, publish it and return it.

    Files are sorted by the end of periods, so a read as of a moment skips those that had ended.
    """
    spark, run_id = model.spark, load.new_run_id()
    order = ["valid_to", "facility_id"]
    hospital_periods(model).repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(_path(root, run_id))
    load.announce(spark, root, run_id)
    return read_history(spark, root, run_id)


def read_history(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """The latest (or a given) published history."""
    run_id = run_id or load.latest_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no published history under {root}")
    return spark.read.parquet(_path(root, run_id))


def hospitals_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The hospital dimension as it was at ``moment``."""
    at = F.lit(moment)
    held = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held).drop("valid_from", "valid_to")


def _path(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/runs/{run_id}/{TABLE}"
