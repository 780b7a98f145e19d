"""Streaming ingest survives a restart and collapses re-sent rows across batches."""

import os
import tempfile

from pyspark.sql import functions as F

from vitalstar.operators.reshape import source_facts, union_all
from vitalstar.plans import analyses as an
from vitalstar.plans.model import RawExtracts, StarModel
from vitalstar.streaming.ingest import LandingSource, completeness_result, ingest_facts, monitor_completeness

TABLES = ("spending_scores", "readmission_program", "penalty_program")


def land(spark, folder, landing, part):
    """Write part 1 (first half by line), part 2 (second half) or part 3 (a re-sent copy of part 1)."""
    ex = RawExtracts(spark, folder)
    for spec in ex.specs:
        if spec.source_table not in TABLES:
            continue
        raw = spark.read.parquet(ex.path(spec.source_table))
        mid = raw.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY line_no)")).first()[0]
        rows = raw.where(F.col("line_no") > mid) if part == 2 else raw.where(F.col("line_no") <= mid)
        rows.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, spec.source_table, f"part-{part}"))


def sources(spark, folder, landing):
    ex = RawExtracts(spark, folder)
    return [LandingSource(s, os.path.join(landing, s.source_table) + "/*", spark.read.parquet(ex.path(s.source_table)).schema)
            for s in ex.specs if s.source_table in TABLES]


def batch_facts(spark, folder):
    ex = RawExtracts(spark, folder)
    return union_all([source_facts(s, df) for s, df in ex.sources() if s.source_table in TABLES])


def as_set(df):
    return sorted((tuple(r) for r in df.select("facility_id", "measure_id", "file_year", "value").collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def test_ingest_restarts_without_loss_or_double_counting(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = (os.path.join(work, x) for x in ("landing", "facts", "checkpoint"))
    land(spark, sf0001, landing, 1)
    ingest_facts(spark, sources(spark, sf0001, landing), out, ckpt, max_files_per_trigger=1)
    # The job stops here; new files land, including re-sent copies of rows already ingested.
    land(spark, sf0001, landing, 2)
    land(spark, sf0001, landing, 3)
    ingest_facts(spark, sources(spark, sf0001, landing), out, ckpt, max_files_per_trigger=1)
    got = spark.read.parquet(out)
    assert as_set(got) == as_set(batch_facts(spark, sf0001))


def test_completeness_monitor_final_result(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = (os.path.join(work, x) for x in ("landing", "result", "checkpoint"))
    for part in (1, 2, 3):
        land(spark, sf0001, landing, part)
    monitor_completeness(spark, sources(spark, sf0001, landing), out, ckpt, max_files_per_trigger=2)
    got = sorted(tuple(r) for r in completeness_result(spark, out).collect())
    expected = an.completeness_by_topic(StarModel.from_folder(spark, sf0001)).where(
        F.col("topic").isin("Payment_and_Value_of_Care", "Readmissions_Reduction_Program", "HAC_Reduction_Program"))
    assert got == sorted(tuple(r) for r in expected.collect())


def test_receipts_and_watermark(spark):
    import datetime as dt

    from tests.delivery import schema_of
    from vitalstar.streaming.ingest import monitor_receipts, receipts_result, watermarked_receipts

    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing", "spending_scores")
    t0 = dt.datetime(2026, 1, 12, 10, 5, tzinfo=dt.timezone.utc)
    schema = schema_of("spending_scores")

    def rows(*items):
        return [tuple({"line_no": n, "received_at": t, "facility_id": f, "measure_id": "SPND-1"}.get(c) for c in schema.names)
                for n, t, f in items]

    hour = dt.timedelta(hours=1)
    files = [
        rows((1, t0, "1"), (2, t0, "000001"), (3, t0 + 2 * hour, "2"), (4, t0 + 3 * hour, "3")),
        rows((5, t0 + 4 * hour, "4")),
        # Arrives last: a row for an hour far behind the watermark, a copy of line 1 and an on-time row.
        rows((6, t0, "5"), (1, t0, "1"), (7, t0 + 5 * hour, "6")),
    ]
    for i, part in enumerate(files):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(os.path.join(landing, f"part-{i}"))
    spec = [s for s in RawExtracts(spark, write_landing_manifest(spark, work)).specs if s.source_table == "spending_scores"][0]
    src = [LandingSource(spec, os.path.join(landing, "*"), schema)]

    monitor_receipts(spark, src, os.path.join(work, "r"), os.path.join(work, "rc"), max_files_per_trigger=1)
    got = {(r.window_start.hour, r.rows, r.distinct_facilities) for r in receipts_result(spark, os.path.join(work, "r")).collect()}
    # Every arrival counts, copies included; IDs are compared in canonical form.
    assert got == {(10, 4, 2), (12, 1, 1), (13, 1, 1), (14, 1, 1), (15, 1, 1)}

    watermarked_receipts(spark, src, os.path.join(work, "w"), os.path.join(work, "wc"), max_files_per_trigger=1)
    kept = {(r.window_start.hour, r.rows) for r in spark.read.parquet(os.path.join(work, "w")).collect()}
    # The two rows for hour 10 in the last file came after the watermark had passed it and are dropped;
    # only windows the watermark has closed are emitted, each once.
    assert (10, 2) in kept and all(h < 15 for h, _ in kept)
    assert len(kept) == len({h for h, _ in kept})


def write_landing_manifest(spark, work):
    from tests.delivery import write_delivery

    return write_delivery(spark, {}, os.path.join(work, "delivery"))
