-- Child rows (current versions) whose non-NULL foreign key matches no parent.
WITH cur AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
), ev AS (
  SELECT * FROM vehicle_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
)
SELECT 'trips' AS table_name, 'vehicle_id' AS column_name, id AS record_id, vehicle_id AS missing_id
FROM cur WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT id FROM vehicles)
UNION ALL
SELECT 'trips', 'driver_id', id, driver_id
FROM cur WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT id FROM drivers)
UNION ALL
SELECT 'vehicle_events', 'vehicle_id', id, vehicle_id
FROM ev WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT id FROM vehicles)
ORDER BY table_name, column_name, record_id
