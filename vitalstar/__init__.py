"""vitalstar: hospital-quality extracts to a validated star model, with analyses, audits, loads and streams on Spark.

Subpackages: ``functions`` (column expressions for cleaning), ``sources`` (manifest, layouts, raw scans and CSV),
``operators`` (reshapes, entity reconciliation, distributed position buckets), ``plans`` (the model, analyses,
audits, load jobs and the named jobs of ``plans.queries``) and ``streaming`` (file-stream ingest and monitors).
"""

__version__ = "0.1.0"
