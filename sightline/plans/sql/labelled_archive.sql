-- Earliest valid copy per id with the label in force at its publish time (DuckDB).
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
, kept AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (
    PARTITION BY detection_oid
    ORDER BY timestamp_detected NULLS LAST, geographical_location_oid NULLS LAST, item_name NULLS LAST, video_camera_oid NULLS LAST, published_at) = 1
), steps AS (
  SELECT geographical_location_oid, min(geographical_location) AS geographical_location, 'upsert' AS change_type,
         TIMESTAMPTZ '0001-01-01 00:00:00+00' AS changed_at, -1 AS change_id
  FROM locations GROUP BY 1
  UNION ALL
  SELECT DISTINCT geographical_location_oid, geographical_location, lower(change_type), changed_at, change_id
  FROM location_changes WHERE lower(change_type) IN ('upsert', 'delete')
), as_published AS (
  SELECT k.*, s.geographical_location, s.change_type
  FROM kept k JOIN steps s
    ON s.geographical_location_oid = k.geographical_location_oid AND s.changed_at <= k.published_at
  QUALIFY row_number() OVER (PARTITION BY k.detection_oid ORDER BY s.changed_at DESC, s.change_id DESC) = 1
)
SELECT detection_oid, geographical_location_oid, geographical_location, video_camera_oid, item_name,
       timestamp_detected, published_at, CAST(to_timestamp(timestamp_detected) AS DATE) AS event_date
FROM as_published WHERE change_type = 'upsert'
