"""The source manifest: which extract feeds which topic, in which layout.

The manifest is a fixed configuration table (one row per topic) read once when a
plan is built; it decides which columns become measures, so it must be known to
the driver before any data is touched. It never grows with the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

LAYOUT_WIDE_DECLARED = "wide_declared"
LAYOUT_LONG_SCORE = "long_score"
LAYOUT_LONG_CODED = "long_coded"
LAYOUT_WIDE_DISCOVERED = "wide_discovered"
LAYOUTS = (LAYOUT_WIDE_DECLARED, LAYOUT_LONG_SCORE, LAYOUT_LONG_CODED, LAYOUT_WIDE_DISCOVERED)

MANIFEST_TABLE = "topic_manifest"


@dataclass(frozen=True)
class SourceSpec:
    """One fact source: a raw extract, its topic label and the rules that reshape it."""

    topic: str
    source_table: str
    layout: str
    file_year: int
    code_column: str | None = None
    primary_metric: str | None = None
    source_rank: int = 0

    @property
    def topic_key(self) -> str:
        """The topic as it prefixes measure IDs: upper-cased, not slugged."""
        return self.topic.upper()

    @property
    def id_column(self) -> str:
        return "provider_number" if self.layout == LAYOUT_WIDE_DECLARED else "facility_id"

    @property
    def is_current_era(self) -> bool:
        """2026-style extracts carry entity attributes and arrival times."""
        return self.layout != LAYOUT_WIDE_DECLARED


def read_manifest(spark: SparkSession, manifest_path: str) -> list[SourceSpec]:
    """Load the manifest table and return its sources ordered by ``source_rank``."""
    rows = spark.read.parquet(manifest_path).collect()
    specs = []
    for r in rows:
        d = r.asDict()
        if d["layout"] not in LAYOUTS:
            raise ValueError(f"unknown layout {d['layout']!r} for topic {d['topic']!r}")
        specs.append(
            SourceSpec(
                topic=d["topic"],
                source_table=d["source_table"],
                layout=d["layout"],
                file_year=int(str(d["file_year"]).strip()),
                code_column=d.get("code_column"),
                primary_metric=d.get("primary_metric"),
                source_rank=int(d["source_rank"]),
            )
        )
    return sorted(specs, key=lambda s: s.source_rank)
