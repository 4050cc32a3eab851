-- Rows as stored and distinct first-column values of each fleet table.
SELECT 'vehicles' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM vehicles
UNION ALL SELECT 'drivers', count(*), count(DISTINCT id) FROM drivers
UNION ALL SELECT 'trips', count(*), count(DISTINCT id) FROM trips
UNION ALL SELECT 'vehicle_events', count(*), count(DISTINCT id) FROM vehicle_events
UNION ALL SELECT 'telemetry', count(*), count(DISTINCT id) FROM telemetry
UNION ALL SELECT 'csv_drops', count(*), count(DISTINCT file_path) FROM csv_drops
