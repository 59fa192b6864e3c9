-- Deduplicated detections per location the dimension does not list (DuckDB).
WITH earliest AS (
  SELECT * FROM detections
  QUALIFY row_number() OVER (
    PARTITION BY detection_oid
    ORDER BY timestamp_detected NULLS LAST, geographical_location_oid NULLS LAST,
             item_name NULLS LAST, video_camera_oid NULLS LAST) = 1
)
SELECT geographical_location_oid,
       count(*) AS detections,
       count(DISTINCT item_name) AS distinct_items,
       min(timestamp_detected) AS first_detected,
       max(timestamp_detected) AS last_detected
FROM earliest
WHERE geographical_location_oid IS NOT NULL
  AND geographical_location_oid NOT IN (
    SELECT geographical_location_oid FROM locations WHERE geographical_location_oid IS NOT NULL)
GROUP BY 1
