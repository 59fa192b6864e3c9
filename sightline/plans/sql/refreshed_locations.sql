-- The location dimension after its change feed: last change per id wins (DuckDB).
WITH changes AS (
  SELECT DISTINCT ON (change_id) * FROM location_changes
), last_change AS (
  SELECT geographical_location_oid, geographical_location, lower(change_type) AS kind
  FROM changes
  QUALIFY row_number() OVER (
    PARTITION BY geographical_location_oid ORDER BY changed_at DESC, change_id DESC) = 1
), base AS (
  SELECT geographical_location_oid, min(geographical_location) AS geographical_location
  FROM locations WHERE geographical_location_oid IS NOT NULL GROUP BY 1
)
SELECT geographical_location_oid, geographical_location FROM base
WHERE geographical_location_oid NOT IN (SELECT geographical_location_oid FROM last_change)
UNION ALL
SELECT geographical_location_oid, geographical_location FROM last_change WHERE kind = 'upsert'
