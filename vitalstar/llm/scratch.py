"""Intermediate tables of one run, written where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalstar.session import work_folder


class Scratch:
    """Parquet tables in a fresh folder below the cluster's shared checkpoint folder.

    Writing a table cuts its lineage: a lost executor costs a reread, not a rerun of
    what came before, and the planner knows the table's true size.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = work_folder(spark, purpose)
        self._made: dict[str, str] = {}
        self._tables = 0

    def save(self, df: DataFrame, name: str) -> DataFrame:
        self._tables += 1
        path = f"{self.folder}/{self._tables}-{name}"
        df.write.parquet(path)
        self._made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this run wrote and no longer needs."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._made[name])
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
