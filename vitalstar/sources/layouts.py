"""Layout rules: which columns of an extract are identifiers, codes, metrics or excluded.

These rules run on column names when the plan is built, so a new metric column in
an extract becomes new measures without any schema change.
"""

from __future__ import annotations

import re

from vitalstar.sources.manifest import (
    LAYOUT_LONG_CODED,
    LAYOUT_LONG_SCORE,
    LAYOUT_WIDE_DECLARED,
    LAYOUT_WIDE_DISCOVERED,
    SourceSpec,
)

# Non-metric columns of the long extracts keyed by a measure code.
LONG_NON_METRIC = (
    "line_no", "received_at", "facility_id", "facility_name", "address", "city_town", "state",
    "zip_code", "county_parish", "telephone_number", "measure_id", "measure_name", "condition",
    "compared_to_national", "footnote", "start_date", "end_date",
)

# Non-metric columns of the wide penalty extract, by exact name and by name ending.
WIDE_NON_METRIC = ("line_no", "received_at", "facility_name", "facility_id", "state", "fiscal_year", "payment_reduction")
WIDE_NON_METRIC_SUFFIXES = ("footnote", "start_date", "end_date")

# The five fixed metrics of the extract coded by measure name.
CODED_METRICS = (
    "number_of_discharges", "excess_readmission_ratio", "predicted_readmission_rate",
    "expected_readmission_rate", "number_of_readmissions",
)

# The six declared 2011 rate columns: (column, measure ID, display name).
DECLARED_METRICS = (
    ("death_rate_heart_attack", "LEGACY2011_MORTALITY_HEART_ATTACK", "Mortality Rate - Heart Attack (2011)"),
    ("death_rate_heart_failure", "LEGACY2011_MORTALITY_HEART_FAILURE", "Mortality Rate - Heart Failure (2011)"),
    ("death_rate_pneumonia", "LEGACY2011_MORTALITY_PNEUMONIA", "Mortality Rate - Pneumonia (2011)"),
    ("readmission_rate_heart_attack", "LEGACY2011_READMISSION_HEART_ATTACK", "Readmission Rate - Heart Attack (2011)"),
    ("readmission_rate_heart_failure", "LEGACY2011_READMISSION_HEART_FAILURE", "Readmission Rate - Heart Failure (2011)"),
    ("readmission_rate_pneumonia", "LEGACY2011_READMISSION_PNEUMONIA", "Readmission Rate - Pneumonia (2011)"),
)

ID_COLUMNS = ("provider_number", "facility_id")

_UNNAMED = re.compile(r"^(Unnamed.*|_c\d+)$")


def is_unnamed(column: str) -> bool:
    """Blank headers, as pandas ('Unnamed: 3') or Spark ('_c3') would name them."""
    return column.strip() == "" or bool(_UNNAMED.match(column))


def metric_columns(spec: SourceSpec, columns: list[str]) -> list[str]:
    """Metric columns of an extract under its layout, in table order.

    Declared and coded layouts return their fixed lists even when the extract
    lacks a column; the reshape then yields null values for it.
    """
    if spec.layout == LAYOUT_WIDE_DECLARED:
        return [c for c, _, _ in DECLARED_METRICS]
    if spec.layout == LAYOUT_LONG_CODED:
        return list(CODED_METRICS)
    if spec.layout == LAYOUT_LONG_SCORE:
        excluded = set(LONG_NON_METRIC) | {spec.code_column}
        return [c for c in columns if c not in excluded and not is_unnamed(c)]
    if spec.layout == LAYOUT_WIDE_DISCOVERED:
        return [
            c for c in columns
            if c not in WIDE_NON_METRIC and not c.endswith(WIDE_NON_METRIC_SUFFIXES) and not is_unnamed(c)
        ]
    raise ValueError(f"unknown layout {spec.layout!r}")


def column_roles(spec: SourceSpec, columns: list[str]) -> list[tuple[str, str]]:
    """(column, role) for every column, role being 'id', 'code', 'metric' or 'excluded'."""
    metrics = set(metric_columns(spec, columns))
    roles = []
    for c in columns:
        if c in ID_COLUMNS:
            role = "id"
        elif spec.code_column and c == spec.code_column:
            role = "code"
        elif c in metrics:
            role = "metric"
        else:
            role = "excluded"
        roles.append((c, role))
    return roles
