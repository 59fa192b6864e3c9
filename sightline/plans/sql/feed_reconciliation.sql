-- Per publish day, what became of each delivered log message (DuckDB).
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
, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY feed_partition, feed_offset) AS delivery FROM decoded
), kept AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (
    PARTITION BY detection_oid
    ORDER BY timestamp_detected NULLS LAST, geographical_location_oid NULLS LAST, item_name NULLS LAST, video_camera_oid NULLS LAST, published_at, feed_partition, feed_offset) = 1
), classed AS (
  SELECT CAST(n.published_at AS DATE) AS publish_date,
    CASE
      WHEN n.delivery > 1 THEN 'redelivered'
      WHEN n.reason IS NOT NULL THEN 'invalid'
      WHEN k.feed_offset IS NULL THEN 'repeated'
      WHEN k.geographical_location_oid IN
        (SELECT l.geographical_location_oid FROM locations l WHERE l.geographical_location_oid IS NOT NULL) THEN 'served'
      ELSE 'unknown_location'
    END AS outcome
  FROM numbered n LEFT JOIN kept k USING (feed_partition, feed_offset)
)
SELECT publish_date, count(*) AS delivered,
       count(*) FILTER (outcome = 'redelivered') AS redelivered,
       count(*) FILTER (outcome = 'invalid') AS invalid,
       count(*) FILTER (outcome = 'repeated') AS repeated,
       count(*) FILTER (outcome = 'unknown_location') AS unknown_location,
       count(*) FILTER (outcome = 'served') AS served
FROM classed GROUP BY 1
