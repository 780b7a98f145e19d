-- Facilities whose 2026 extracts disagree on the facility name.
SELECT facility_id, hospital_name, state, has_name_conflict_2026
FROM hospitals
WHERE has_name_conflict_2026 = 1
