-- Top 5 items per known location after earliest-copy dedup (DuckDB).
WITH earliest AS (
  SELECT * FROM detections
  QUALIFY row_number() OVER (
    PARTITION BY detection_oid
    ORDER BY timestamp_detected NULLS LAST, geographical_location_oid NULLS LAST,
             item_name NULLS LAST, video_camera_oid NULLS LAST) = 1
), counts AS (
  SELECT geographical_location_oid, item_name, count(*) AS item_count
  FROM earliest
  WHERE geographical_location_oid IN (
    SELECT geographical_location_oid FROM locations WHERE geographical_location_oid IS NOT NULL)
  GROUP BY 1, 2
)
SELECT geographical_location_oid,
       CAST(row_number() OVER (
         PARTITION BY geographical_location_oid
         ORDER BY item_count DESC, item_name NULLS LAST) AS INTEGER) AS item_rank,
       item_name
FROM counts
QUALIFY item_rank <= 5
