-- Detection ids with two or more rows: copies, versions, time span, conflicts (DuckDB).
SELECT detection_oid,
       count(*) AS copies,
       count(DISTINCT struct_pack(l := geographical_location_oid, i := item_name, t := timestamp_detected)) AS versions,
       min(timestamp_detected) AS first_detected,
       max(timestamp_detected) AS last_detected,
       count(DISTINCT struct_pack(l := geographical_location_oid, i := item_name)) > 1 AS conflicting
FROM detections
WHERE detection_oid IS NOT NULL
GROUP BY 1
HAVING count(*) >= 2
