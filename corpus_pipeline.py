"""From raw documents to a training mix, in stages that can be rerun one by one.

Each stage takes the documents that the one before it kept, as a written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstar.llm.decontamination import drop_contaminated
from vitalstar.llm.jobs import surrogate_key, table
from vitalstar.llm.near_duplicates import drop_near_duplicates
from vitalstar.llm.pii import replace_pii
from vitalstar.llm.quality_classifier import drop_low_quality
from vitalstar.llm.scratch import Scratch
from vitalstar.llm.source_mixing import mix_sources


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, table(spark, sf_dir, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID of each group of near duplicates."""
    return drop_near_duplicates(docs, threshold=85)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that benchmark passages make up a twentieth of or more."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data; ``n_chars`` follows the new text."""
    replaced = replace_pii(docs, surrogate_key(spark), report=False)
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return replaced


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents to balance their sources, in random order."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("personal data", replace_personal_data),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the training mix."""
    docs, scratch = table(spark, sf_dir, "documents"), Scratch(spark, "corpus-pipeline")
    for k, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, sf_dir), f"stage {k}".replace(" ", "-"))
        if k:
            scratch.drop(f"stage-{k - 1}")
    return docs
