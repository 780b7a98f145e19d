"""Build small delivery folders of raw extracts from hand-written rows.

Every column is text except ``line_no``, ``received_at`` and the manifest's
``source_rank``, as in real deliveries. Tables that a test does not fill are
written empty with their full column list. The names and values are made up for
the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import types as T

COMMON_2026 = ["line_no", "received_at", "facility_id", "facility_name", "address", "city_town", "state", "zip_code",
               "county_parish", "telephone_number"]
TABLE_COLUMNS = {
    "hospital_directory": ["line_no", "provider_number", "hospital_name", "address_1", "address_2", "address_3", "city",
                           "state", "zip_code", "county", "phone_number", "hospital_type", "hospital_ownership",
                           "emergency_services"],
    "legacy_outcomes": ["line_no", "provider_number", "hospital_name", "state", "death_rate_heart_attack",
                        "death_rate_heart_failure", "death_rate_pneumonia", "readmission_rate_heart_attack",
                        "readmission_rate_heart_failure", "readmission_rate_pneumonia", "patients_heart_attack"],
    "complication_scores": COMMON_2026 + ["measure_id", "measure_name", "compared_to_national", "denominator", "score",
                                          "lower_estimate", "higher_estimate", "footnote", "start_date", "end_date"],
    "infection_scores": COMMON_2026 + ["measure_id", "measure_name", "compared_to_national", "score", "footnote",
                                       "start_date", "end_date"],
    "timely_care": COMMON_2026 + ["condition", "measure_id", "measure_name", "score", "sample", "footnote",
                                  "start_date", "end_date"],
    "spending_scores": COMMON_2026 + ["measure_id", "measure_name", "score", "footnote", "start_date", "end_date"],
    "readmission_program": ["line_no", "received_at", "facility_name", "facility_id", "state", "measure_name",
                            "number_of_discharges", "footnote", "excess_readmission_ratio", "predicted_readmission_rate",
                            "expected_readmission_rate", "number_of_readmissions", "start_date", "end_date"],
    "penalty_program": ["line_no", "received_at", "facility_name", "facility_id", "state", "fiscal_year",
                        "safety_composite_value", "lbi_sir", "lbi_sir_footnote", "total_hac_score", "payment_reduction",
                        "payment_reduction_footnote", "infection_start_date"],
}
MANIFEST = [
    ("Legacy_2011", "legacy_outcomes", "wide_declared", "2011", None, None, 0),
    ("Complications_and_Deaths", "complication_scores", "long_score", "2026", "measure_id", "score", 1),
    ("HAIs", "infection_scores", "long_score", "2026", "measure_id", "score", 2),
    ("Readmissions_Reduction_Program", "readmission_program", "long_coded", "2026", "measure_name", None, 3),
    ("Payment_and_Value_of_Care", "spending_scores", "long_score", "2026", "measure_id", "score", 4),
    ("Timely_and_Effective_Care", "timely_care", "long_score", "2026", "measure_id", "score", 5),
    ("HAC_Reduction_Program", "penalty_program", "wide_discovered", "2026", None, None, 6),
]
DROP = dt.datetime(2026, 1, 12, 8, 0, tzinfo=dt.timezone.utc)


def schema_of(table: str) -> T.StructType:
    fields = []
    for c in TABLE_COLUMNS[table]:
        if c == "line_no":
            fields.append(T.StructField(c, T.LongType(), False))
        elif c == "received_at":
            fields.append(T.StructField(c, T.TimestampType(), False))
        else:
            fields.append(T.StructField(c, T.StringType()))
    return T.StructType(fields)


def write_delivery(spark, tables: dict[str, list[dict]], folder: str | None = None) -> str:
    """Write the manifest and every raw table; rows are dicts, missing cells are null."""
    folder = folder or tempfile.mkdtemp(prefix="delivery-")
    manifest_schema = ("topic string, source_table string, layout string, file_year string, code_column string, "
                       "primary_metric string, source_rank int")
    spark.createDataFrame(MANIFEST, manifest_schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "topic_manifest.parquet"))
    for table in TABLE_COLUMNS:
        rows = tables.get(table, [])
        cols = TABLE_COLUMNS[table]
        filled = []
        for i, r in enumerate(rows):
            r = dict(r)
            r.setdefault("line_no", i + 1)
            if "received_at" in cols:
                r.setdefault("received_at", DROP + dt.timedelta(minutes=i))
            filled.append(tuple(r.get(c) for c in cols))
        spark.createDataFrame(filled, schema_of(table)).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{table}.parquet"))
    return folder
