-- Deduplicated detections per location and item, every location (DuckDB).
WITH earliest AS (
  SELECT * FROM detections
  QUALIFY row_number() OVER (
    PARTITION BY detection_oid
    ORDER BY timestamp_detected NULLS LAST, geographical_location_oid NULLS LAST,
             item_name NULLS LAST, video_camera_oid NULLS LAST) = 1
)
SELECT geographical_location_oid, item_name, count(*) AS item_count
FROM earliest
GROUP BY 1, 2
