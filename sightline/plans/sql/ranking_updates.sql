-- Rank changes in the top 5 of each known location, recomputed from scratch for every publish day (DuckDB).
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
, days AS (
  SELECT DISTINCT CAST(published_at AS DATE) AS publish_date FROM valid
), kept AS (
  SELECT d.publish_date, v.* FROM days d JOIN valid v ON CAST(v.published_at AS DATE) <= d.publish_date
  QUALIFY row_number() OVER (
    PARTITION BY d.publish_date, detection_oid
    ORDER BY timestamp_detected NULLS LAST, geographical_location_oid NULLS LAST, item_name NULLS LAST, video_camera_oid NULLS LAST) = 1
), counts AS (
  SELECT publish_date, geographical_location_oid, item_name, count(*) AS n FROM kept
  WHERE geographical_location_oid IN
    (SELECT l.geographical_location_oid FROM locations l WHERE l.geographical_location_oid IS NOT NULL)
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT publish_date, geographical_location_oid, item_name,
         row_number() OVER (PARTITION BY publish_date, geographical_location_oid ORDER BY n DESC, item_name) AS item_rank
  FROM counts QUALIFY item_rank <= 5
), next_days AS (
  SELECT publish_date, lead(publish_date) OVER (ORDER BY publish_date) AS next_date FROM days
), before AS (
  SELECT next_date AS publish_date, geographical_location_oid, item_name, item_rank AS previous_rank
  FROM ranked JOIN next_days USING (publish_date) WHERE next_date IS NOT NULL
)
SELECT publish_date, geographical_location_oid, item_name,
       CAST(item_rank AS INTEGER) AS item_rank, CAST(previous_rank AS INTEGER) AS previous_rank
FROM ranked FULL JOIN before USING (publish_date, geographical_location_oid, item_name)
WHERE item_rank IS DISTINCT FROM previous_rank
