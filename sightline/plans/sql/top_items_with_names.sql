-- Top-5 ranking with the smallest listed label and the count behind each rank (DuckDB).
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
), ranked AS (
  SELECT geographical_location_oid,
         CAST(row_number() OVER (
           PARTITION BY geographical_location_oid
           ORDER BY item_count DESC, item_name NULLS LAST) AS INTEGER) AS item_rank,
         item_name, item_count
  FROM counts
  QUALIFY item_rank <= 5
), labels AS (
  SELECT geographical_location_oid, min(geographical_location) AS geographical_location
  FROM locations WHERE geographical_location_oid IS NOT NULL GROUP BY 1
)
SELECT r.geographical_location_oid, l.geographical_location, r.item_rank, r.item_name, r.item_count
FROM ranked r JOIN labels l USING (geographical_location_oid)
