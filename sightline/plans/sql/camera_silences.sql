-- Each camera's longest silence on the log (DuckDB).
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
, times AS (
  SELECT video_camera_oid, published_at, count(DISTINCT (feed_partition, feed_offset)) AS messages
  FROM valid WHERE video_camera_oid IS NOT NULL GROUP BY 1, 2
), silences AS (
  SELECT video_camera_oid, published_at AS silent_from,
         lead(published_at) OVER (PARTITION BY video_camera_oid ORDER BY published_at) AS next_message,
         coalesce(next_message, (SELECT max(published_at) FROM detection_feed)) AS silent_until,
         sum(messages) OVER (PARTITION BY video_camera_oid) AS messages
  FROM times
)
SELECT video_camera_oid, CAST(messages AS BIGINT) AS messages, silent_from, silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 1000000.0 AS silent_seconds,
       next_message IS NULL AS ongoing
FROM silences
QUALIFY row_number() OVER (PARTITION BY video_camera_oid ORDER BY silent_until - silent_from DESC, silent_from) = 1
