-- Per known location: deduplicated detections, distinct items, distinct cameras (DuckDB).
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
       count(DISTINCT video_camera_oid) AS cameras
FROM earliest
WHERE geographical_location_oid IN (
  SELECT geographical_location_oid FROM locations WHERE geographical_location_oid IS NOT NULL)
GROUP BY 1
