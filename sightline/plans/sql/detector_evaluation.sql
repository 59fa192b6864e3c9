-- First reported and final item of each detection id, with the mean confidence of first reports (DuckDB).
WITH parsed AS (
  SELECT feed_partition, feed_offset, published_at, payload,
         CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j
  FROM detection_feed
), typed AS (
  SELECT *, json_type(j) AS t_all,
         coalesce(json_type(j, '$.detection_oid'), 'NULL') AS t_id,
         coalesce(json_type(j, '$.timestamp_detected'), 'NULL') AS t_ts,
         coalesce(json_type(j, '$.item_name'), 'NULL') AS t_item,
         coalesce(json_type(j, '$.geographical_location_oid'), 'NULL') AS t_loc,
         coalesce(json_type(j, '$.video_camera_oid'), 'NULL') AS t_cam
  FROM parsed
), decoded AS (
  SELECT *,
    CASE
      WHEN payload IS NULL THEN 'null_payload'
      WHEN j IS NULL OR t_all <> 'OBJECT' THEN 'not_json'
      WHEN t_id = 'NULL' OR t_ts = 'NULL' OR t_item = 'NULL' THEN 'missing_field'
      WHEN t_id NOT IN ('BIGINT', 'UBIGINT') OR t_ts NOT IN ('BIGINT', 'UBIGINT') OR t_item <> 'VARCHAR'
        OR t_loc NOT IN ('NULL', 'BIGINT', 'UBIGINT') OR t_cam NOT IN ('NULL', 'BIGINT', 'UBIGINT')
        THEN 'wrong_type'
    END AS reason
  FROM typed
), valid AS (
  SELECT feed_partition, feed_offset, published_at,
         CASE WHEN json_type(j, '$.confidence') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN CAST(json_extract(j, '$.confidence') AS DOUBLE) END AS confidence,
         CAST(json_extract(j, '$.detection_oid') AS BIGINT) AS detection_oid,
         CASE WHEN t_loc <> 'NULL' THEN CAST(json_extract(j, '$.geographical_location_oid') AS BIGINT) END
           AS geographical_location_oid,
         CASE WHEN t_cam <> 'NULL' THEN CAST(json_extract(j, '$.video_camera_oid') AS BIGINT) END
           AS video_camera_oid,
         json_extract_string(j, '$.item_name') AS item_name,
         CAST(json_extract(j, '$.timestamp_detected') AS BIGINT) AS timestamp_detected
  FROM decoded
  WHERE reason IS NULL
)
, first_reports AS (
  SELECT detection_oid, item_name AS reported_item, confidence FROM valid
  QUALIFY row_number() OVER (
    PARTITION BY detection_oid ORDER BY published_at, feed_partition, feed_offset) = 1
), final_copies AS (
  SELECT detection_oid, item_name AS final_item FROM valid
  QUALIFY row_number() OVER (
    PARTITION BY detection_oid
    ORDER BY timestamp_detected NULLS LAST, geographical_location_oid NULLS LAST, item_name NULLS LAST, video_camera_oid NULLS LAST) = 1
)
SELECT reported_item, final_item, count(*) AS detections, avg(confidence) AS mean_confidence
FROM first_reports JOIN final_copies USING (detection_oid)
GROUP BY 1, 2
