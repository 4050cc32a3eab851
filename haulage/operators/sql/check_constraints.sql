-- Violations of keys, uniqueness, NOT NULL and length rules (trips and events at current versions).
WITH cur AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
), ev AS (
  SELECT * FROM vehicle_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
), keys AS (
  SELECT 'vehicles' AS table_name, 'primary_key' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS record_key, count(*) AS occurrences FROM vehicles GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'drivers', 'primary_key', 'id', CAST(id AS VARCHAR), count(*) FROM drivers GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'trips', 'primary_key', 'id', CAST(id AS VARCHAR), count(*) FROM cur GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'vehicle_events', 'primary_key', 'id', CAST(id AS VARCHAR), count(*) FROM ev GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'vehicles', 'unique', 'plate', plate, count(*) FROM vehicles WHERE plate IS NOT NULL GROUP BY plate HAVING count(*) > 1
), rows AS (
  SELECT 'vehicles' AS table_name, 'not_null' AS rule, 'plate' AS column_name, CAST(id AS VARCHAR) AS record_key, 1 AS occurrences FROM vehicles WHERE plate IS NULL
  UNION ALL SELECT 'vehicles', 'max_length', 'plate', CAST(id AS VARCHAR), 1 FROM vehicles WHERE length(plate) > 10
  UNION ALL SELECT 'vehicles', 'max_length', 'model', CAST(id AS VARCHAR), 1 FROM vehicles WHERE length(model) > 100
  UNION ALL SELECT 'vehicles', 'max_length', 'vehicle_type', CAST(id AS VARCHAR), 1 FROM vehicles WHERE length(vehicle_type) > 50
  UNION ALL SELECT 'vehicles', 'max_length', 'status', CAST(id AS VARCHAR), 1 FROM vehicles WHERE length(status) > 20
  UNION ALL SELECT 'drivers', 'not_null', 'name', CAST(id AS VARCHAR), 1 FROM drivers WHERE name IS NULL
  UNION ALL SELECT 'drivers', 'max_length', 'name', CAST(id AS VARCHAR), 1 FROM drivers WHERE length(name) > 255
  UNION ALL SELECT 'trips', 'max_length', 'origin', CAST(id AS VARCHAR), 1 FROM cur WHERE length(origin) > 100
  UNION ALL SELECT 'trips', 'max_length', 'destination', CAST(id AS VARCHAR), 1 FROM cur WHERE length(destination) > 100
  UNION ALL SELECT 'vehicle_events', 'max_length', 'event_kind', CAST(id AS VARCHAR), 1 FROM ev WHERE length(event_kind) > 100
  UNION ALL SELECT 'vehicle_events', 'max_length', 'priority', CAST(id AS VARCHAR), 1 FROM ev WHERE length(priority) > 20
)
SELECT table_name, rule, column_name, record_key, CAST(occurrences AS BIGINT) AS occurrences FROM keys
UNION ALL
SELECT table_name, rule, column_name, record_key, CAST(occurrences AS BIGINT) FROM rows
ORDER BY table_name, rule, column_name, record_key
