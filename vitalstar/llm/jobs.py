"""Named corpus jobs: each applies one operator to the whole tables of a folder.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding) as ``<table>.parquet``.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstar.llm.decontamination import contamination_report
from vitalstar.llm.language_id import language_report
from vitalstar.llm.language_model import language_model_report
from vitalstar.llm.license_scan import find_licenses
from vitalstar.llm.near_duplicates import near_duplicate_groups
from vitalstar.llm.ngram_join import linked_groups
from vitalstar.llm.pii import replace_pii
from vitalstar.llm.quality_classifier import quality_report
from vitalstar.llm.quality_rules import quality_rules_report
from vitalstar.llm.source_mixing import mix_sources
from vitalstar.llm.toxicity import toxicity_report
from vitalstar.llm.whitening import whiten


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def surrogate_key(spark: SparkSession) -> str:
    """The secret from which surrogates are made: the session's own setting, or else a random one that is set for the session.

    Set it to get the same surrogates in later sessions.
    """
    key = spark.conf.get("spark.vitalstar.surrogateKey", None)
    if key is None:
        key = secrets.token_hex(32)
        spark.conf.set("spark.vitalstar.surrogateKey", key)
    return key


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is made of benchmark passages."""
    return contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that documents carry a notice of."""
    return find_licenses(table(spark, folder, "documents"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and the distance to the language references, per document."""
    return quality_rules_report(table(spark, folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document is in."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The language model's log probability of each document."""
    return language_model_report(table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated to balance their sources, in random order."""
    return mix_sources(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality classifier's score of each document."""
    return quality_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document."""
    return toxicity_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document."""
    return language_report(table(spark, folder, "documents"))


def documents_without_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with surrogates for personal data."""
    return replace_pii(table(spark, folder, "documents"), surrogate_key(spark))


def documents_linked_by_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents that each one is linked with through shared four-word n-grams."""
    return linked_groups(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's values on the main components of all, scaled to unit variance."""
    return whiten(table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
