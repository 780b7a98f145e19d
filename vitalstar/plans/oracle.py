"""DuckDB SQL that states what the jobs return, written independently of the Spark plans.

Each statement reads the raw extracts registered as views under their table
names and rebuilds, in plain SQL, the model pieces it needs (facts, catalog,
entities) before computing the job's result. Tests run both engines on the same
folder and compare the results; the SQL is deliberately literal (window
functions, QUALIFY, UNION ALL) rather than tuned.
"""

from __future__ import annotations

from vitalstar.functions.text import NUMBER_PATTERN, OWNERSHIP_LABELS, SCAN_NULL_TOKENS

# Column layout of the raw extracts, by table.
LONG_SCORE_METRICS = {
    "complication_scores": ("denominator", "score", "lower_estimate", "higher_estimate"),
    "infection_scores": ("score",),
    "timely_care": ("score", "sample"),
    "spending_scores": ("score",),
}
CODED_METRICS = ("number_of_discharges", "excess_readmission_ratio", "predicted_readmission_rate",
                 "expected_readmission_rate", "number_of_readmissions")
PENALTY_METRICS = ("safety_composite_value", "safety_composite_w_z_score", "lbi_sir", "lbi_w_z_score", "cui_sir",
                   "cui_w_z_score", "sci_sir", "sci_w_z_score", "cdf_sir", "cdf_w_z_score", "mrb_sir", "mrb_w_z_score",
                   "total_hac_score")
LEGACY_METRICS = (
    ("death_rate_heart_attack", "LEGACY2011_MORTALITY_HEART_ATTACK", "Mortality Rate - Heart Attack (2011)"),
    ("death_rate_heart_failure", "LEGACY2011_MORTALITY_HEART_FAILURE", "Mortality Rate - Heart Failure (2011)"),
    ("death_rate_pneumonia", "LEGACY2011_MORTALITY_PNEUMONIA", "Mortality Rate - Pneumonia (2011)"),
    ("readmission_rate_heart_attack", "LEGACY2011_READMISSION_HEART_ATTACK", "Readmission Rate - Heart Attack (2011)"),
    ("readmission_rate_heart_failure", "LEGACY2011_READMISSION_HEART_FAILURE", "Readmission Rate - Heart Failure (2011)"),
    ("readmission_rate_pneumonia", "LEGACY2011_READMISSION_PNEUMONIA", "Readmission Rate - Pneumonia (2011)"),
)
CURRENT_TABLES = ("complication_scores", "infection_scores", "readmission_program", "spending_scores", "timely_care",
                  "penalty_program")
ENTITY_SOURCE_COLUMNS = {
    "hospital_name": "facility_name", "address": "address", "city": "city_town", "state": "state",
    "zip_code": "zip_code", "county": "county_parish", "phone_number": "telephone_number",
}
NO_ADDRESS_TABLES = ("readmission_program", "penalty_program")
ATTRS = ("hospital_name", "address", "city", "state", "zip_code", "county", "phone_number")

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in SCAN_NULL_TOKENS)
_WS = r"[\t\n\x0b\f\r \x1c-\x1f\x85\p{Z}]"


def q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def tok(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def canon(c: str) -> str:
    s = strip(c)
    return f"(CASE WHEN {s} = '' THEN NULL WHEN length({s}) >= 6 THEN {s} ELSE lpad({s}, 6, '0') END)"


def num(c: str) -> str:
    s = strip(c)
    return f"(CASE WHEN regexp_full_match({s}, {q(NUMBER_PATTERN)}) THEN CAST({s} AS DOUBLE) END)"


def slug(c: str) -> str:
    return f"upper(regexp_replace(regexp_replace({c}, '[^A-Za-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'))"


def slug_text(text: str) -> str:
    import re

    return re.sub(r"^_+|_+$", "", re.sub(r"[^A-Za-z0-9]+", "_", text)).upper()


def rnd(x: str, d: int) -> str:
    return f"CAST(ROUND(CAST({x} AS DECIMAL(38, 9)), {d}) AS DOUBLE)"


def topic_of(table: str) -> str:
    return f"(SELECT topic FROM topic_manifest WHERE source_table = {q(table)})"


def rank_of(table: str) -> str:
    return f"(SELECT source_rank FROM topic_manifest WHERE source_table = {q(table)})"


def _long_facts(table: str, code: str, metrics: tuple[str, ...], primary: str | None) -> str:
    cols = ", ".join(f"{tok(m)} AS {m}" for m in metrics)
    base = f"(SELECT DISTINCT line_no, {tok('facility_id')} AS fid, {tok(code)} AS code, {cols} FROM {table})"
    parts = []
    for m in metrics:
        suffix = "" if m == primary else "__" + slug_text(m)
        parts.append(
            f"SELECT {canon('fid')} AS facility_id, upper({topic_of(table)}) || '__' || {slug('code')} || {q(suffix)} "
            f"AS measure_id, 2026 AS file_year, {num(m)} AS value, {topic_of(table)} AS topic FROM {base}")
    return " UNION ALL ".join(parts)


def facts_sql() -> str:
    """All fact rows with their topic, as one UNION ALL."""
    legacy_cols = ", ".join(f"{tok(c)} AS {c}" for c, _, _ in LEGACY_METRICS)
    legacy_base = f"(SELECT DISTINCT line_no, {tok('provider_number')} AS fid, {legacy_cols} FROM legacy_outcomes)"
    parts = [
        f"SELECT {canon('fid')} AS facility_id, {q(mid)} AS measure_id, 2011 AS file_year, {num(c)} AS value, "
        f"'Legacy_2011' AS topic FROM {legacy_base}"
        for c, mid, _ in LEGACY_METRICS
    ]
    for table, metrics in LONG_SCORE_METRICS.items():
        parts.append(_long_facts(table, "measure_id", metrics, "score"))
    parts.append(_long_facts("readmission_program", "measure_name", CODED_METRICS, None))
    pen_cols = ", ".join(f"{tok(c)} AS {c}" for c in PENALTY_METRICS)
    pen_base = f"(SELECT DISTINCT line_no, {tok('facility_id')} AS fid, {pen_cols} FROM penalty_program)"
    for c in PENALTY_METRICS:
        parts.append(
            f"SELECT {canon('fid')} AS facility_id, 'HAC_REDUCTION_PROGRAM__{slug_text(c)}' AS measure_id, "
            f"2026 AS file_year, {num(c)} AS value, 'HAC_Reduction_Program' AS topic FROM {pen_base}")
    return " UNION ALL ".join(parts)


def catalog_sql() -> str:
    parts = [f"SELECT {q(mid)} AS measure_id, {q(name)} AS measure_name, 'Legacy_2011' AS topic, 2011 AS file_year"
             for _, mid, name in LEGACY_METRICS]
    for table, metrics in LONG_SCORE_METRICS.items():
        firsts = (f"(SELECT code, coalesce(name, code) AS n FROM (SELECT {tok('measure_id')} AS code, "
                  f"{tok('measure_name')} AS name, line_no FROM {table}) WHERE code IS NOT NULL "
                  f"QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no) = 1)")
        for m in metrics:
            suffix = "" if m == "score" else "__" + slug_text(m)
            label = "n" if m == "score" else f"n || {q(' (' + m + ')')}"
            parts.append(f"SELECT upper({topic_of(table)}) || '__' || {slug('code')} || {q(suffix)} AS measure_id, "
                         f"{label} AS measure_name, {topic_of(table)} AS topic, 2026 AS file_year FROM {firsts}")
    codes = f"(SELECT DISTINCT {tok('measure_name')} AS code FROM readmission_program WHERE {tok('measure_name')} IS NOT NULL)"
    for m in CODED_METRICS:
        parts.append(f"SELECT upper({topic_of('readmission_program')}) || '__' || {slug('code')} || '__{slug_text(m)}' "
                     f"AS measure_id, code || {q(' (' + m + ')')} AS measure_name, "
                     f"{topic_of('readmission_program')} AS topic, 2026 AS file_year FROM {codes}")
    for c in PENALTY_METRICS:
        parts.append(f"SELECT 'HAC_REDUCTION_PROGRAM__{slug_text(c)}' AS measure_id, {q(c)} AS measure_name, "
                     f"'HAC_Reduction_Program' AS topic, 2026 AS file_year")
    return " UNION ALL ".join(parts)


def _ownership(c: str) -> str:
    collapsed = strip(f"regexp_replace({c}, '{_WS}+', ' ', 'g')")
    whens = " ".join(f"WHEN {collapsed} = {q(k)} THEN {q(v)}" for k, v in OWNERSHIP_LABELS.items())
    return f"(CASE WHEN {c} IS NULL OR {collapsed} = '' THEN NULL {whens} ELSE {collapsed} END)"


def _clean(c: str) -> str:
    s = strip(tok(c))
    return f"(CASE WHEN {s} IN ('', 'nan') THEN NULL ELSE {s} END)"


def directory_sql() -> str:
    listing = (
        f"SELECT line_no, {canon(_clean('provider_number'))} AS facility_id, {_clean('hospital_name')} AS hospital_name, "
        f"{_clean('address_1')} AS address, {_clean('city')} AS city, {_clean('state')} AS state, "
        f"{_clean('zip_code')} AS zip_code, upper({_clean('county')}) AS county, {_clean('phone_number')} AS phone_number, "
        f"{_clean('hospital_type')} AS hospital_type, {_ownership(_clean('hospital_ownership'))} AS hospital_ownership, "
        f"CASE {_clean('emergency_services')} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS emergency_services "
        f"FROM hospital_directory"
    )
    return (f"SELECT * EXCLUDE (line_no) FROM ({listing}) "
            f"QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY line_no) = 1")


def candidates_sql() -> str:
    parts = []
    for t in CURRENT_TABLES:
        cols = ", ".join(
            (f"CAST(NULL AS VARCHAR) AS {a}" if (t in NO_ADDRESS_TABLES and a not in ("hospital_name", "state"))
             else f"{tok(src)} AS {a}")
            for a, src in ENTITY_SOURCE_COLUMNS.items())
        parts.append(
            f"SELECT * EXCLUDE (line_no) FROM (SELECT {topic_of(t)} AS source_topic, {rank_of(t)} AS source_rank, "
            f"{canon(tok('facility_id'))} AS facility_id, {cols}, line_no FROM {t}) "
            f"QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY line_no) = 1")
    return " UNION ALL ".join(parts)


def model_ctes() -> str:
    """WITH clause defining facts, catalog, directory, candidates, survivors, flags and hospitals."""
    attrs = ", ".join(ATTRS)
    survivors = (f"SELECT facility_id, source_topic, {attrs} FROM candidates QUALIFY row_number() OVER "
                 f"(PARTITION BY facility_id ORDER BY (CASE WHEN address IS NOT NULL THEN 1 ELSE 0 END) + "
                 f"(CASE WHEN zip_code IS NOT NULL THEN 1 ELSE 0 END) DESC, source_rank DESC) = 1")
    conflicts = ("SELECT facility_id, COUNT(DISTINCT hospital_name) AS distinct_names, "
                 "CASE WHEN COUNT(DISTINCT hospital_name) > 1 THEN 1 ELSE 0 END AS has_name_conflict "
                 "FROM candidates GROUP BY facility_id")
    merged_attrs = ", ".join(f"coalesce(n.{a}, o.{a}) AS {a}" for a in ATTRS)
    hospitals = (
        f"SELECT coalesce(n.facility_id, o.facility_id) AS facility_id, {merged_attrs}, o.hospital_type, "
        f"o.hospital_ownership, o.emergency_services, CAST(NULL AS DOUBLE) AS beds, CAST(NULL AS DOUBLE) AS lat, "
        f"CAST(NULL AS DOUBLE) AS lon, CASE WHEN o.present THEN 1 ELSE 0 END AS in_2011_data, "
        f"CASE WHEN n.present THEN 1 ELSE 0 END AS in_2026_data, coalesce(c.has_name_conflict, 0) AS has_name_conflict_2026 "
        f"FROM (SELECT *, TRUE AS present FROM directory) o "
        f"FULL OUTER JOIN (SELECT *, TRUE AS present FROM survivors) n ON o.facility_id = n.facility_id "
        f"LEFT JOIN conflicts c ON n.present AND c.facility_id IS NOT DISTINCT FROM n.facility_id"
    )
    flags = (f"SELECT {canon('fid')} AS facility_id, 2026 AS file_year, pr AS payment_reduction FROM "
             f"(SELECT DISTINCT line_no, {tok('facility_id')} AS fid, {tok('payment_reduction')} AS pr FROM penalty_program)")
    return (f"WITH facts_t AS ({facts_sql()}), facts AS (SELECT facility_id, measure_id, file_year, value FROM facts_t), "
            f"catalog AS ({catalog_sql()}), directory AS ({directory_sql()}), candidates AS ({candidates_sql()}), "
            f"survivors AS ({survivors}), conflicts AS ({conflicts}), hospitals AS ({hospitals}), flags AS ({flags}) ")


def all_sql() -> dict[str, str]:
    """Oracle SQL per job name, for the jobs whose result SQL can state exactly."""
    m_card = "COMPLICATIONS_AND_DEATHS__DTH_30_CARD"
    sql = {
        "fact_table": "SELECT * FROM facts",
        "measure_catalog": "SELECT * FROM catalog",
        "hospital_dimension": "SELECT * FROM hospitals",
        "payment_reduction_flags": "SELECT * FROM flags",
        "clean_directory": "SELECT * FROM directory",
        "entity_candidates": "SELECT * FROM candidates",
        "entity_survivors": "SELECT * FROM survivors",
        "name_conflict_flags": "SELECT * FROM conflicts",
        "legacy_outcome_facts": "SELECT facility_id, measure_id, file_year, value FROM facts_t WHERE topic = 'Legacy_2011'",
        "long_score_facts": ("SELECT facility_id, measure_id, file_year, value FROM facts_t WHERE topic IN "
                             "(SELECT topic FROM topic_manifest WHERE layout = 'long_score')"),
        "readmission_facts": ("SELECT facility_id, measure_id, file_year, value FROM facts_t WHERE topic = "
                              "'Readmissions_Reduction_Program'"),
        "penalty_wide_facts": ("SELECT facility_id, measure_id, file_year, value FROM facts_t WHERE topic = "
                               "'HAC_Reduction_Program'"),
        "completeness_by_topic": (
            "SELECT m.topic, f.file_year, COUNT(*) AS total_cells, COUNT(f.value) AS reported, "
            "COUNT(*) - COUNT(f.value) AS missing, "
            f"{rnd('100.0 * (COUNT(*) - COUNT(f.value)) / COUNT(*)', 1)} AS pct_missing "
            "FROM facts f JOIN catalog m ON m.measure_id = f.measure_id GROUP BY m.topic, f.file_year "
            "ORDER BY pct_missing DESC"),
        "name_conflict_audit": ("SELECT facility_id, hospital_name, state, has_name_conflict_2026 FROM hospitals "
                                "WHERE has_name_conflict_2026 = 1"),
        "facility_topic_coverage": (
            "SELECT f.facility_id, COUNT(DISTINCT m.topic) AS topics_with_data FROM facts f JOIN catalog m ON "
            "m.measure_id = f.measure_id WHERE m.file_year = 2026 AND f.value IS NOT NULL GROUP BY f.facility_id"),
        "state_measure_means": (
            "SELECT h.state, f.measure_id, COUNT(*) AS fact_rows, COUNT(DISTINCT CASE WHEN f.value IS NOT NULL THEN "
            "f.facility_id END) AS reporting_facilities, AVG(f.value) AS avg_value FROM facts f JOIN hospitals h ON "
            "h.facility_id = f.facility_id GROUP BY h.state, f.measure_id"),
        "facility_reporting_rate": (
            "SELECT facility_id, COUNT(*) AS fact_rows, COUNT(value) AS reported, "
            "CAST(COUNT(value) AS DOUBLE) / COUNT(*) AS reporting_share FROM facts GROUP BY facility_id"),
        "measure_value_summary": (
            "SELECT m.measure_id, m.topic, COUNT(f.measure_id) AS fact_rows, COUNT(f.value) AS reported, "
            "MIN(f.value) AS min_value, MAX(f.value) AS max_value, AVG(f.value) AS avg_value FROM catalog m "
            "LEFT JOIN facts f ON f.measure_id = m.measure_id GROUP BY m.measure_id, m.topic"),
        "penalty_flag_by_state": (
            "SELECT h.state, p.payment_reduction, COUNT(DISTINCT p.facility_id) AS facilities FROM flags p "
            "JOIN hospitals h ON h.facility_id = p.facility_id GROUP BY h.state, p.payment_reduction"),
        "state_topic_completeness": (
            "SELECT h.state, m.topic, COUNT(*) AS total_cells, COUNT(*) - COUNT(f.value) AS missing, "
            f"{rnd('100.0 * (COUNT(*) - COUNT(f.value)) / COUNT(*)', 1)} AS pct_missing FROM facts f "
            "JOIN catalog m ON m.measure_id = f.measure_id JOIN hospitals h ON h.facility_id = f.facility_id "
            "GROUP BY h.state, m.topic"),
        "measure_value_buckets": (
            "SELECT facility_id, measure_id, value, ROW_NUMBER() OVER w AS position, CAST(NTILE(4) OVER w AS INTEGER) AS bucket "
            "FROM facts WHERE value IS NOT NULL WINDOW w AS (PARTITION BY measure_id ORDER BY value DESC, facility_id ASC NULLS FIRST)"),
        "facility_measure_pivot": (
            "SELECT p.facility_id, h.hospital_name, h.state, " + ", ".join(
                f"MAX(CASE WHEN p.measure_id = {q(m)} THEN p.value END) AS {m.split('__', 1)[1].lower()}"
                for m in ("COMPLICATIONS_AND_DEATHS__DTH_30_CARD", "COMPLICATIONS_AND_DEATHS__DTH_30_HFAIL",
                          "COMPLICATIONS_AND_DEATHS__DTH_30_LUNG", "COMPLICATIONS_AND_DEATHS__DTH_30_BRAIN",
                          "HAIS__INF_5_SIR"))
            + " FROM facts p LEFT JOIN hospitals h ON h.facility_id = p.facility_id WHERE p.facility_id IS NOT NULL "
            "AND p.measure_id IN ("
            "'COMPLICATIONS_AND_DEATHS__DTH_30_CARD', 'COMPLICATIONS_AND_DEATHS__DTH_30_HFAIL', "
            "'COMPLICATIONS_AND_DEATHS__DTH_30_LUNG', 'COMPLICATIONS_AND_DEATHS__DTH_30_BRAIN', 'HAIS__INF_5_SIR') "
            "GROUP BY p.facility_id, h.hospital_name, h.state"),
        "era_change_by_condition": " UNION ALL ".join(
            f"SELECT o.facility_id, {q(c)} AS condition, o.value AS value_2011, n.value AS value_2026, "
            f"{rnd('n.value - o.value', 2)} AS change FROM facts o JOIN facts n ON o.facility_id = n.facility_id "
            f"WHERE o.measure_id = {q(old)} AND n.measure_id = {q(new)} AND o.value IS NOT NULL AND n.value IS NOT NULL"
            for c, old, new in (("heart_attack", "LEGACY2011_MORTALITY_HEART_ATTACK", "COMPLICATIONS_AND_DEATHS__DTH_30_CARD"),
                                ("heart_failure", "LEGACY2011_MORTALITY_HEART_FAILURE", "COMPLICATIONS_AND_DEATHS__DTH_30_HFAIL"),
                                ("pneumonia", "LEGACY2011_MORTALITY_PNEUMONIA", "COMPLICATIONS_AND_DEATHS__DTH_30_PNEU"))),
        "state_era_change": (
            ", ch AS (" + " UNION ALL ".join(
                f"SELECT o.facility_id, {q(c)} AS condition, n.value - o.value AS d FROM facts o JOIN facts n ON "
                f"o.facility_id = n.facility_id WHERE o.measure_id = {q(old)} AND n.measure_id = {q(new)} AND "
                f"o.value IS NOT NULL AND n.value IS NOT NULL"
                for c, old, new in (("heart_attack", "LEGACY2011_MORTALITY_HEART_ATTACK", "COMPLICATIONS_AND_DEATHS__DTH_30_CARD"),
                                    ("heart_failure", "LEGACY2011_MORTALITY_HEART_FAILURE", "COMPLICATIONS_AND_DEATHS__DTH_30_HFAIL"),
                                    ("pneumonia", "LEGACY2011_MORTALITY_PNEUMONIA", "COMPLICATIONS_AND_DEATHS__DTH_30_PNEU")))
            + f") SELECT h.state, ch.condition, COUNT(*) AS facilities, {rnd('AVG(' + rnd('d', 2) + ')', 2)} AS avg_change "
            "FROM ch JOIN hospitals h ON h.facility_id = ch.facility_id GROUP BY h.state, ch.condition"),
        "measure_top_facilities": (
            "SELECT measure_id, rank, facility_id, value FROM (SELECT measure_id, facility_id, value, CAST(ROW_NUMBER() "
            "OVER (PARTITION BY measure_id ORDER BY value DESC, facility_id) AS INTEGER) AS rank FROM facts WHERE "
            "value IS NOT NULL AND facility_id IS NOT NULL) WHERE rank <= 10"),
        "era_overlap_summary": (
            "SELECT COUNT(*) AS total_facilities, COUNT(*) FILTER (WHERE in_2011_data = 1) AS in_2011, "
            "COUNT(*) FILTER (WHERE in_2026_data = 1) AS in_2026, "
            "COUNT(*) FILTER (WHERE in_2011_data = 1 AND in_2026_data = 1) AS in_both FROM hospitals"),
        "fact_null_rate": (
            "SELECT (SELECT COUNT(*) FROM catalog) AS measures, COUNT(*) AS fact_rows, COUNT(*) - COUNT(value) AS null_values, "
            "CAST(COUNT(*) - COUNT(value) AS DOUBLE) / NULLIF(COUNT(*), 0) AS null_share FROM facts"),
        "table_row_counts": (
            "SELECT 'hospitals' AS table_name, COUNT(*) AS row_count FROM hospitals UNION ALL "
            "SELECT 'measures', COUNT(*) FROM catalog UNION ALL SELECT 'hospital_measures', COUNT(*) FROM facts "
            "UNION ALL SELECT 'hac_payment_reduction', COUNT(*) FROM flags"),
        "name_conflict_detail": (
            "SELECT c.facility_id, c.source_topic, c.source_rank, c.hospital_name FROM candidates c JOIN conflicts k "
            "ON k.facility_id = c.facility_id WHERE k.has_name_conflict = 1 AND c.hospital_name IS NOT NULL"),
        "survivor_source_share": (
            "SELECT t.topic AS source_topic, (SELECT COUNT(*) FROM candidates c WHERE c.source_topic = t.topic) AS candidates, "
            "(SELECT COUNT(*) FROM survivors s WHERE s.source_topic = t.topic) AS survivors FROM topic_manifest t "
            "WHERE t.file_year = '2026'"),
        "era_attribute_changes": " UNION ALL ".join(
            f"SELECT o.facility_id, {q(a)} AS attribute, o.{a} AS old_value, n.{a} AS new_value FROM directory o "
            f"JOIN survivors n ON n.facility_id = o.facility_id WHERE o.{a} IS NOT NULL AND n.{a} IS NOT NULL "
            f"AND o.{a} <> n.{a}" for a in ATTRS),
        "measure_name_search": ("SELECT * FROM catalog WHERE lower(measure_name) LIKE '%death rate%'"),
        "orphan_facts": (
            "SELECT DISTINCT 'hospital_measures' AS child_table, f.facility_id, f.measure_id, 'hospitals' AS missing_parent "
            "FROM facts f WHERE NOT EXISTS (SELECT 1 FROM hospitals h WHERE h.facility_id = f.facility_id) UNION "
            "SELECT DISTINCT 'hospital_measures', f.facility_id, f.measure_id, 'measures' FROM facts f WHERE NOT EXISTS "
            "(SELECT 1 FROM catalog m WHERE m.measure_id = f.measure_id) UNION SELECT DISTINCT 'hac_payment_reduction', "
            "p.facility_id, NULL, 'hospitals' FROM flags p WHERE NOT EXISTS (SELECT 1 FROM hospitals h WHERE "
            "h.facility_id = p.facility_id)"),
    }
    # A body starting with a comma adds CTEs to the model's WITH clause before its SELECT.
    out = {name: model_ctes() + body for name, body in sql.items()}
    # Raw-table jobs that need no model pieces.
    out["raw_extract_scan"] = "SELECT " + ", ".join(
        f"{tok(c)} AS {c}" if c not in ("line_no", "received_at") else c
        for c in ("line_no", "received_at", "facility_id", "facility_name", "address", "city_town", "state", "zip_code",
                  "county_parish", "telephone_number", "condition", "measure_id", "measure_name", "score", "sample",
                  "footnote", "start_date", "end_date")) + " FROM timely_care"
    out["csv_extract_roundtrip"] = out["raw_extract_scan"]
    out["repeated_row_report"] = " UNION ALL ".join(
        f"SELECT {q(t)} AS table_name, (SELECT COUNT(*) FROM {t}) AS input_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * "
        f"FROM {t})) AS distinct_rows, (SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) "
        f"AS repeated_rows"
        for t in ("hospital_directory", "legacy_outcomes") + CURRENT_TABLES)
    out["duplicate_listing_report"] = (
        f"SELECT {canon(tok('provider_number'))} AS facility_id, COUNT(*) AS listings, MIN(line_no) AS kept_line_no FROM "
        "(SELECT DISTINCT * FROM hospital_directory) GROUP BY 1 HAVING COUNT(*) > 1")
    model_sql = dict(
        not_null_violations=" UNION ALL ".join(
            f"SELECT {q(t)} AS table_name, {q(c)} AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows "
            f"FROM {v}"
            for t, v, cols in (("hospitals", "hospitals", ("facility_id", "in_2011_data", "in_2026_data",
                                                           "has_name_conflict_2026")),
                               ("measures", "catalog", ("measure_id", "measure_name", "topic", "file_year")),
                               ("hospital_measures", "facts", ("facility_id", "measure_id", "file_year")),
                               ("hac_payment_reduction", "flags", ("facility_id", "file_year")))
            for c in cols),
        primary_key_violations=" UNION ALL ".join(
            f"SELECT {q(t)} AS table_name, {key} AS key_value, COUNT(*) AS rows FROM {v} GROUP BY {key} HAVING COUNT(*) > 1"
            for t, v, key in (("hospitals", "hospitals", "coalesce(facility_id, '')"),
                              ("measures", "catalog", "coalesce(measure_id, '')"),
                              ("hospital_measures", "facts", "coalesce(facility_id, '') || '|' || coalesce(measure_id, '')"),
                              ("hac_payment_reduction", "flags",
                               "coalesce(facility_id, '') || '|' || coalesce(CAST(file_year AS VARCHAR), '')"))),
        streaming_fact_ingest="SELECT * FROM facts WHERE file_year = 2026",
        streaming_completeness_monitor=(
            "SELECT m.topic, f.file_year, COUNT(*) AS total_cells, COUNT(f.value) AS reported, "
            "COUNT(*) - COUNT(f.value) AS missing, "
            f"{rnd('100.0 * (COUNT(*) - COUNT(f.value)) / COUNT(*)', 1)} AS pct_missing "
            "FROM facts f JOIN catalog m ON m.measure_id = f.measure_id WHERE f.file_year = 2026 "
            "GROUP BY m.topic, f.file_year"),
        measure_id_collisions=(
            ", keys AS (" + " UNION ALL ".join(
                [f"SELECT DISTINCT {q(t)} AS topic, {tok(code)} AS code, {q(m)} AS col, upper({topic_of(t)}) || '__' || "
                 f"{slug(tok(code))} || {q('' if m == 'score' and code == 'measure_id' else '__' + slug_text(m))} AS measure_id "
                 f"FROM {t} WHERE {tok(code)} IS NOT NULL"
                 for t, code, metrics in [(t, "measure_id", ms) for t, ms in LONG_SCORE_METRICS.items()]
                 + [("readmission_program", "measure_name", CODED_METRICS)]
                 for m in metrics]) + ") "
            "SELECT measure_id, COUNT(*) AS sources FROM keys GROUP BY measure_id HAVING COUNT(*) > 1"),
    )
    for name, body in model_sql.items():
        out[name] = model_ctes() + body
    out["source_profile"] = " UNION ALL ".join(
        [f"SELECT 'Legacy_2011' AS topic, COUNT(DISTINCT {canon(tok('provider_number'))}) AS facilities, "
         f"CAST(NULL AS BIGINT) AS codes, 6 AS metric_columns FROM legacy_outcomes"]
        + [f"SELECT {topic_of(t)}, COUNT(DISTINCT {canon(tok('facility_id'))}), COUNT(DISTINCT {tok(code)}), {n} FROM {t}"
           for t, code, n in [(t, "measure_id", len(ms)) for t, ms in LONG_SCORE_METRICS.items()]
           + [("readmission_program", "measure_name", len(CODED_METRICS))]]
        + [f"SELECT 'HAC_Reduction_Program', COUNT(DISTINCT {canon(tok('facility_id'))}), NULL, {len(PENALTY_METRICS)} "
           f"FROM penalty_program"])
    out["ownership_canonicalization"] = (
        f"SELECT raw_value, {_ownership(tok('raw_value'))} AS canonical, COUNT(*) AS listings FROM "
        "(SELECT DISTINCT line_no, hospital_ownership AS raw_value FROM hospital_directory) GROUP BY raw_value")
    id_tables = [("hospital_directory", "provider_number"), ("legacy_outcomes", "provider_number")] + [
        (t, "facility_id") for t in CURRENT_TABLES]
    out["facility_id_normalization"] = (
        "SELECT raw_id, " + canon("raw_id") + " AS facility_id, CAST(COUNT(DISTINCT t) AS INTEGER) AS source_tables FROM ("
        + " UNION ALL ".join(f"SELECT DISTINCT {c} AS raw_id, {q(t)} AS t FROM {t}" for t, c in id_tables)
        + ") WHERE raw_id IS NOT NULL GROUP BY raw_id")
    sentinels = ", ".join(q(x) for x in ("Not Available", "Not Applicable", "N/A", "Too Few to Report", ""))
    cls_parts = []
    for topic, t, metrics in ([("Legacy_2011", "legacy_outcomes", tuple(c for c, _, _ in LEGACY_METRICS))]
                              + [(None, t, ms) for t, ms in LONG_SCORE_METRICS.items()]
                              + [(None, "readmission_program", CODED_METRICS), (None, "penalty_program", PENALTY_METRICS)]):
        topic_expr = q(topic) if topic else topic_of(t)
        cols = ", ".join(f"{tok(m)} AS {m}" for m in metrics)
        for m in metrics:
            st = strip(m)
            cls_parts.append(
                f"SELECT {topic_expr} AS topic, {q(m)} AS column_name, COUNT(*) AS cells, "
                f"COUNT(*) FILTER (WHERE {m} IS NOT NULL AND {st} NOT IN ({sentinels}) AND regexp_full_match({st}, "
                f"{q(NUMBER_PATTERN)})) AS numeric, COUNT(*) FILTER (WHERE {m} IS NULL OR {st} IN ({sentinels})) AS missing, "
                f"COUNT(*) FILTER (WHERE {m} IS NOT NULL AND {st} NOT IN ({sentinels}) AND NOT regexp_full_match({st}, "
                f"{q(NUMBER_PATTERN)})) AS unparseable FROM (SELECT DISTINCT line_no, {cols} FROM {t})")
    out["unparseable_value_report"] = " UNION ALL ".join(cls_parts)
    out["receipt_counts_by_hour"] = " UNION ALL ".join(
        f"SELECT {q(t)} AS source_table, date_trunc('hour', received_at) AS window_start, COUNT(*) AS rows, "
        f"COUNT(DISTINCT {canon(tok('facility_id'))}) AS distinct_facilities FROM {t} GROUP BY 2" for t in CURRENT_TABLES)
    out["late_row_report"] = " UNION ALL ".join(
        f"SELECT {q(t)} AS source_table, MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at, "
        f"COUNT(*) AS rows, COUNT(*) FILTER (WHERE received_at > (SELECT MIN(received_at) FROM {t}) + INTERVAL 24 HOUR) "
        f"AS late_rows FROM {t}" for t in CURRENT_TABLES)
    return out
