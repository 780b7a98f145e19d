"""Session helpers: building a session and finding the shared work folder.

Jobs that write (checkpoints, loads, exports, stream sinks) put their output under
the folder the cluster names in ``spark.checkpoint.dir``. Only when a session has
none (a laptop or a test) is a private temporary folder created for it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Plans here are built from many small expressions; capturing a Python stack
    # trace for each API call would cost more than building the plan itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Stream deduplication keeps one key per ingested row; RocksDB holds that state
    # on local disk and in the checkpoint instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "vitalstar", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and UTC as the session time zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a private one only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured and (not sc.master.startswith("local") or sc.master.startswith("local-cluster")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="vitalstar-checkpoints-"))
    return sc.getCheckpointDir()


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path doesn't exist; any other error is raised."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def work_folder(spark: SparkSession, purpose: str, fresh: bool = True) -> str:
    """A folder for one job's output under the shared checkpoint folder.

    ``fresh`` gives every call its own folder, so a run never reads or removes
    output of another run.
    """
    root = checkpoint_root(spark).rstrip("/")
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{root}/vitalstar/{purpose}{suffix}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once and read back from a new table in the shared work folder.

    The table is compressed, later steps read only the columns that they need, and the
    planner knows its size.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_jobs(jobs: dict, max_parallel: int = 4) -> dict:
    """Run independent Spark actions at once and return their results by name.

    Each value is a function without arguments that triggers one or more Spark
    jobs. The scheduler interleaves their tasks, so small stages of one job (a
    single-file extract, say) do not leave the other cores idle. The first error
    is raised after all jobs have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(jobs)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in jobs.items()}
    return {name: f.result() for name, f in futures.items()}

