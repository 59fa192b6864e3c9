-- Raw detections of known locations with the smallest listed label (DuckDB).
WITH labels AS (
  SELECT geographical_location_oid, min(geographical_location) AS geographical_location
  FROM locations WHERE geographical_location_oid IS NOT NULL GROUP BY 1
)
SELECT d.geographical_location_oid, d.video_camera_oid, d.detection_oid, d.item_name,
       d.timestamp_detected, l.geographical_location
FROM detections d JOIN labels l USING (geographical_location_oid)
