-- The five detection columns, every row as stored (DuckDB).
SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected
FROM detections
