-- Distinct non-null location ids of the dimension (DuckDB).
SELECT DISTINCT geographical_location_oid FROM locations WHERE geographical_location_oid IS NOT NULL
