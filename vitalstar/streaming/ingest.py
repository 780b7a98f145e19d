"""Structured Streaming jobs over the 2026 extracts as they land.

Each extract is a file stream. Re-sent rows are collapsed by a stateful
deduplication on the line number (copies share it), with no watermark: late rows
must be kept and a copy may arrive any time later, so the key state lives as long
as the job. With the RocksDB state store provider that state stays on disk and in
the checkpoint, not in executor memory.

Progress is kept in a checkpoint folder per job; a stopped job restarted with the
same folder resumes where it stopped, and the file sink commits each micro-batch
exactly once, so a restart neither loses nor repeats facts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstar.functions.text import canonical_id
from vitalstar.operators.reshape import source_facts, union_all
from vitalstar.plans.analyses import pct_missing
from vitalstar.sources.manifest import SourceSpec
from vitalstar.session import read_if_present
from vitalstar.sources.raw import null_tokens_in_text, trim_headers


@dataclass(frozen=True)
class LandingSource:
    """A 2026 extract arriving as files in ``path`` (a folder, or a glob of files)."""

    spec: SourceSpec
    path: str
    schema: T.StructType


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a single ``x.parquet`` file becomes a glob matching it."""
    if path.endswith(".parquet"):
        return path[:-1] + "[t]"
    return path


def read_landing(spark: SparkSession, src: LandingSource, max_files_per_trigger: int | None = None) -> DataFrame:
    """The extract as a stream of text rows with scan tokens as nulls."""
    reader = spark.readStream.schema(src.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return null_tokens_in_text(trim_headers(reader.parquet(stream_path(src.path))))


def _deduped(stream: DataFrame) -> DataFrame:
    """Collapse re-sent rows across batches; the state holds one line number per row seen."""
    return stream.dropDuplicates(["line_no"])


def fact_stream(spark: SparkSession, sources: list[LandingSource], with_topic: bool = False,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Union of the fact rows of every landing extract, each row once."""
    frames = []
    for src in sources:
        rows = _deduped(read_landing(spark, src, max_files_per_trigger))
        frames.append(source_facts(src.spec, rows, with_topic=with_topic, collapse_copies=False))
    return union_all(frames)


def _run(writer, trigger_once: bool, timeout: float | None):
    """Start a query; with ``trigger_once`` process what is available and wait for it.

    State gets ``spark.sql.shuffle.partitions`` partitions at the first start, and the
    checkpoint keeps that number for good.
    """
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    query = writer.start()
    if trigger_once:
        query.awaitTermination(timeout)
        if query.exception() is not None:
            raise query.exception()
    return query


def ingest_facts(spark: SparkSession, sources: list[LandingSource], facts_dir: str, checkpoint_dir: str,
                 trigger_once: bool = True, max_files_per_trigger: int | None = None, timeout: float | None = None):
    """Append the facts of landing extracts to ``facts_dir`` (partitioned by file_year).

    With ``trigger_once`` the job processes everything available and stops; run
    it again with the same ``checkpoint_dir`` to pick up new files. Otherwise the
    running query is returned.
    """
    facts = fact_stream(spark, sources, max_files_per_trigger=max_files_per_trigger)
    writer = (facts.writeStream.format("parquet").outputMode("append").partitionBy("file_year")
              .option("checkpointLocation", checkpoint_dir).option("path", facts_dir))
    return _run(writer, trigger_once, timeout)


def _snapshot_writer(path: str):
    """foreachBatch sink that replaces a small result table with each batch's complete result."""
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def monitor_completeness(spark: SparkSession, sources: list[LandingSource], result_dir: str, checkpoint_dir: str,
                         trigger_once: bool = True, max_files_per_trigger: int | None = None,
                         timeout: float | None = None):
    """Running fact counts per topic and year; each batch rewrites the (one row per topic) result."""
    facts = fact_stream(spark, sources, with_topic=True, max_files_per_trigger=max_files_per_trigger)
    counts = facts.where(F.col("measure_id").isNotNull()).groupBy("topic", "file_year").agg(
        F.count(F.lit(1)).alias("total_cells"), F.count("value").alias("reported"))
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_snapshot_writer(result_dir)))
    return _run(writer, trigger_once, timeout)


def completeness_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """The monitor's latest counts with missing cells and the missing percentage."""
    counts = spark.read.parquet(result_dir)
    missing = F.col("total_cells") - F.col("reported")
    return counts.select("topic", F.col("file_year").cast("int").alias("file_year"), "total_cells", "reported",
                         missing.alias("missing"), pct_missing(missing, F.col("total_cells")).alias("pct_missing"))


def _arrivals(spark: SparkSession, sources: list[LandingSource], max_files_per_trigger: int | None,
              watermark: str | None = None) -> DataFrame:
    """Arrivals of all extracts. Each has a watermark of its own, and Spark follows the slowest."""
    frames = []
    for src in sources:
        s = read_landing(spark, src, max_files_per_trigger)
        s = s.withWatermark("received_at", watermark) if watermark else s
        frames.append(s.select(
            F.lit(src.spec.source_table).alias("source_table"),
            "received_at",
            canonical_id(F.col(src.spec.id_column)).alias("facility_id"),
        ))
    return union_all(frames)


def monitor_receipts(spark: SparkSession, sources: list[LandingSource], result_dir: str, checkpoint_dir: str,
                     trigger_once: bool = True, max_files_per_trigger: int | None = None, timeout: float | None = None):
    """Rows and distinct facilities per extract and UTC hour of arrival, every copy counted.

    Two streaming queries: one counts rows per hour; the other deduplicates
    (extract, hour, facility) and counts those, since a distinct count is not a
    streaming aggregate. Results are small (one row per extract and hour).
    """
    hour = F.window("received_at", "1 hour").start.alias("window_start")
    arrivals = _arrivals(spark, sources, max_files_per_trigger).select("source_table", hour, "facility_id")
    rows = arrivals.groupBy("source_table", "window_start").agg(F.count(F.lit(1)).alias("rows"))
    facilities = (arrivals.where(F.col("facility_id").isNotNull())
                  .dropDuplicates(["source_table", "window_start", "facility_id"])
                  .groupBy("source_table", "window_start").agg(F.count(F.lit(1)).alias("distinct_facilities")))
    q1 = _run(rows.writeStream.outputMode("complete").option("checkpointLocation", f"{checkpoint_dir}/rows")
              .foreachBatch(_snapshot_writer(f"{result_dir}/rows")), trigger_once, timeout)
    q2 = _run(facilities.writeStream.outputMode("complete").option("checkpointLocation", f"{checkpoint_dir}/facilities")
              .foreachBatch(_snapshot_writer(f"{result_dir}/facilities")), trigger_once, timeout)
    return q1, q2


def receipts_result(spark: SparkSession, result_dir: str) -> DataFrame:
    rows = spark.read.parquet(f"{result_dir}/rows")
    fac = read_if_present(lambda: spark.read.parquet(f"{result_dir}/facilities"))
    if fac is None:  # no row had a facility
        fac = spark.createDataFrame([], "source_table string, window_start timestamp, distinct_facilities long")
    return rows.join(fac, ["source_table", "window_start"], "left").select(
        "source_table", "window_start", "rows",
        F.coalesce(F.col("distinct_facilities"), F.lit(0)).cast("long").alias("distinct_facilities"))


def watermarked_receipts(spark: SparkSession, sources: list[LandingSource], result_dir: str, checkpoint_dir: str,
                         watermark: str = "1 hour", trigger_once: bool = True,
                         max_files_per_trigger: int | None = None, timeout: float | None = None):
    """Hourly arrival counts in bounded state: a window is emitted and forgotten once the watermark passes it.

    Rows are dropped that come later than ``watermark`` behind the latest arrival of the slowest extract.
    """
    arrivals = _arrivals(spark, sources, max_files_per_trigger, watermark)
    counts = arrivals.groupBy("source_table", F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"))
    out = counts.select("source_table", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows")
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", result_dir))
    return _run(writer, trigger_once, timeout)
