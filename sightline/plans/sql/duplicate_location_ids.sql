-- Location ids listed more than once, with their number of distinct labels (DuckDB).
SELECT geographical_location_oid,
       count(*) AS listings,
       count(DISTINCT geographical_location) AS distinct_labels
FROM locations
GROUP BY 1
HAVING count(*) >= 2
