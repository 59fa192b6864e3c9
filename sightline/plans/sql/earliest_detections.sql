-- One whole row per detection id: the copy with the smallest time; ties by location, item, camera; nulls last (DuckDB).
SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected
FROM detections
QUALIFY row_number() OVER (
  PARTITION BY detection_oid
  ORDER BY timestamp_detected NULLS LAST, geographical_location_oid NULLS LAST,
           item_name NULLS LAST, video_camera_oid NULLS LAST) = 1
