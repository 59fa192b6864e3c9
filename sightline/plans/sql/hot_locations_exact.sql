-- Locations holding at least 5% of all detection rows, with their share (DuckDB).
SELECT geographical_location_oid,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM detections) AS row_share
FROM detections
WHERE geographical_location_oid IS NOT NULL
GROUP BY 1
HAVING row_share >= 0.05
