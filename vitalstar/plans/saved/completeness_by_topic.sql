-- Missing-data audit: share of fact rows without a value, per topic and year.
SELECT m.topic,
       f.file_year,
       COUNT(*) AS total_cells,
       COUNT(f.value) AS reported,
       COUNT(*) - COUNT(f.value) AS missing,
       CAST(ROUND(CAST(100.0 * (COUNT(*) - COUNT(f.value)) / COUNT(*) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS pct_missing
FROM hospital_measures f
JOIN measures m ON m.measure_id = f.measure_id
GROUP BY m.topic, f.file_year
ORDER BY pct_missing DESC
