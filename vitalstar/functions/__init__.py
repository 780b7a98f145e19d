"""Column-level cleaning and formatting expressions."""

from vitalstar.functions.text import (
    MEASURE_SENTINELS,
    NUMBER_PATTERN,
    OWNERSHIP_LABELS,
    SCAN_NULL_TOKENS,
    blank_to_null,
    canonical_category,
    canonical_id,
    collapse_ws,
    ilike_ascii,
    measure_cell_class,
    null_scan_tokens,
    parse_measure,
    round_half_up,
    slug_text,
    slugify,
    strip_ws,
    yes_no_flag,
)

__all__ = [
    "MEASURE_SENTINELS", "NUMBER_PATTERN", "OWNERSHIP_LABELS", "SCAN_NULL_TOKENS",
    "blank_to_null", "canonical_category", "canonical_id", "collapse_ws", "ilike_ascii",
    "measure_cell_class", "null_scan_tokens", "parse_measure", "round_half_up", "slug_text",
    "slugify", "strip_ws", "yes_no_flag",
]
