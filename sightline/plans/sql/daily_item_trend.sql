-- Per known location, item and UTC day: deduplicated count, previous day's count, change (DuckDB).
WITH earliest AS (
  SELECT * FROM detections
  QUALIFY row_number() OVER (
    PARTITION BY detection_oid
    ORDER BY timestamp_detected NULLS LAST, geographical_location_oid NULLS LAST,
             item_name NULLS LAST, video_camera_oid NULLS LAST) = 1
), counts AS (
  SELECT DATE '1970-01-01' + CAST(floor(timestamp_detected / 86400) AS INTEGER) AS detection_date,
         geographical_location_oid, item_name, count(*) AS item_count
  FROM earliest
  WHERE timestamp_detected IS NOT NULL
    AND geographical_location_oid IN (
      SELECT geographical_location_oid FROM locations WHERE geographical_location_oid IS NOT NULL)
  GROUP BY 1, 2, 3
)
SELECT c.detection_date, c.geographical_location_oid, c.item_name, c.item_count,
       coalesce(p.item_count, 0) AS previous_day_count,
       c.item_count - coalesce(p.item_count, 0) AS change
FROM counts c
LEFT JOIN counts p
  ON p.geographical_location_oid = c.geographical_location_oid
 AND p.item_name IS NOT DISTINCT FROM c.item_name
 AND p.detection_date = c.detection_date - 1
