"""Facilities that have arrived in one extract but not in another in time.

Extracts land in any order, so a watermark would lose rows that are processed late but
were received in time. The stream instead keeps the first and last arrival of each
facility in each extract, a state that grows with facilities and not with rows, and
writes what a batch changed. Alerts follow from the earliest and latest of those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstar.session import read_if_present
from vitalstar.streaming.ingest import LandingSource, _arrivals, _run

ARRIVALS = "facility_id string, source_table string, first timestamp, last timestamp"


def track_arrivals(spark: SparkSession, sources: list[LandingSource], result_dir: str, checkpoint_dir: str, trigger_once: bool = True,
                   max_files_per_trigger: int | None = None, timeout: float | None = None):
    """Write each batch's changed arrivals to a folder of its own, which a repeated batch writes again.

    Run it again with the same folders to resume.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_dir}/batch={batch_id}")

    arrivals = _arrivals(spark, sources, max_files_per_trigger).groupBy("facility_id", "source_table").agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    writer = arrivals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return _run(writer, trigger_once, timeout)


def missing_extract_alerts(spark: SparkSession, result_dir: str, tables: list[str], wait_hours: int = 24) -> DataFrame:
    """``(facility_id, missing_table, deadline)`` for every extract without a row of the facility up to its deadline.

    The deadline is ``wait_hours`` after the facility's first arrival in any extract. It counts once any row
    was received at that time or later.
    """
    seen = read_if_present(lambda: spark.read.schema(ARRIVALS).parquet(result_dir))
    if seen is None:
        seen = spark.createDataFrame([], ARRIVALS)
    latest = seen.agg(F.unix_micros(F.max("last"))).first()[0] or 0
    first = [F.min(F.when(F.col("source_table") == t, F.col("first"))).alias(f"first in {t}") for t in tables]
    deadline = F.min("first") + F.make_dt_interval(F.lit(0), F.lit(wait_hours))
    facilities = seen.where("facility_id is not null").groupBy("facility_id").agg(deadline.alias("deadline"), *first)
    each = F.array(*[F.struct(F.lit(t).alias("missing_table"), F.col(f"first in {t}").alias("first")) for t in tables])
    return (facilities.where(F.unix_micros("deadline") <= latest).select("facility_id", "deadline", F.inline(each))
            .where("first is null or first > deadline").select("facility_id", "missing_table", "deadline"))
