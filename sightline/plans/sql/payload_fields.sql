-- Top-level fields and JSON types of the log's messages (DuckDB).
WITH messages AS (
  SELECT published_at, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j
  FROM detection_feed
  QUALIFY row_number() OVER (PARTITION BY feed_partition, feed_offset ORDER BY published_at, payload) = 1
), fields AS (
  SELECT published_at, j, unnest(json_keys(j)) AS field_name
  FROM messages WHERE json_type(j) = 'OBJECT'
), typed AS (
  SELECT published_at, field_name,
    CASE json_type(j, '$."' || field_name || '"')
      WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'HUGEINT' THEN 'integer'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
      ELSE 'number'
    END AS json_type
  FROM fields
)
SELECT field_name, json_type, count(*) AS messages,
       min(published_at) AS first_published, max(published_at) AS last_published,
       (field_name, json_type) IN (
         ('item_name', 'string'), ('detection_oid', 'integer'), ('timestamp_detected', 'integer'),
         ('geographical_location_oid', 'integer'), ('geographical_location_oid', 'null'),
         ('video_camera_oid', 'integer'), ('video_camera_oid', 'null')) AS declared
FROM typed GROUP BY 1, 2
