-- Rows of detections failing each data check, one row per check (DuckDB).
WITH known AS (
  SELECT DISTINCT geographical_location_oid FROM locations WHERE geographical_location_oid IS NOT NULL
), marked AS (
  SELECT d.*, k.geographical_location_oid IS NOT NULL AS listed
  FROM detections d LEFT JOIN known k USING (geographical_location_oid)
)
SELECT 'null_detection_oid' AS "check", count(*) FILTER (WHERE detection_oid IS NULL) AS row_count FROM marked
UNION ALL SELECT 'null_location', count(*) FILTER (WHERE geographical_location_oid IS NULL) FROM marked
UNION ALL SELECT 'null_timestamp', count(*) FILTER (WHERE timestamp_detected IS NULL) FROM marked
UNION ALL SELECT 'null_item', count(*) FILTER (WHERE item_name IS NULL) FROM marked
UNION ALL SELECT 'padded_item', count(*) FILTER (WHERE regexp_matches(item_name, '^\s|\s$')) FROM marked
UNION ALL SELECT 'unknown_location',
  count(*) FILTER (WHERE geographical_location_oid IS NOT NULL AND NOT listed) FROM marked
UNION ALL SELECT 'repeated_copy', count(detection_oid) - count(DISTINCT detection_oid) FROM marked
