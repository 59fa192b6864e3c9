-- Top-5 items per location known to the refreshed dimension (DuckDB).
WITH changes AS (
  SELECT DISTINCT ON (change_id) * FROM location_changes
), last_change AS (
  SELECT geographical_location_oid, lower(change_type) AS kind
  FROM changes
  QUALIFY row_number() OVER (
    PARTITION BY geographical_location_oid ORDER BY changed_at DESC, change_id DESC) = 1
), known AS (
  SELECT geographical_location_oid FROM locations
  WHERE geographical_location_oid IS NOT NULL
    AND geographical_location_oid NOT IN (SELECT geographical_location_oid FROM last_change)
  UNION
  SELECT geographical_location_oid FROM last_change WHERE kind = 'upsert'
), earliest AS (
  SELECT * FROM detections
  QUALIFY row_number() OVER (
    PARTITION BY detection_oid
    ORDER BY timestamp_detected NULLS LAST, geographical_location_oid NULLS LAST,
             item_name NULLS LAST, video_camera_oid NULLS LAST) = 1
), counts AS (
  SELECT geographical_location_oid, item_name, count(*) AS item_count
  FROM earliest
  WHERE geographical_location_oid IN (SELECT geographical_location_oid FROM known)
  GROUP BY 1, 2
)
SELECT geographical_location_oid,
       CAST(row_number() OVER (
         PARTITION BY geographical_location_oid
         ORDER BY item_count DESC, item_name NULLS LAST) AS INTEGER) AS item_rank,
       item_name
FROM counts
QUALIFY item_rank <= 5
