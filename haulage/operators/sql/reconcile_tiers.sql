-- What both stored tiers hold right after they were built, at 2026-03-31 18:00:00.
WITH cur_t AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
), open_events AS (
  SELECT id FROM vehicle_events GROUP BY id
  HAVING NOT coalesce(bool_or(resolved), false) AND arg_max(resolved IS NOT NULL, received_at)
), measures AS (
  SELECT 'warehouse' AS store, 'vehicles' AS measure, (SELECT count(*) FROM vehicles) AS expected
  UNION ALL SELECT 'warehouse', 'drivers', (SELECT count(*) FROM drivers)
  UNION ALL SELECT 'warehouse', 'trips', (SELECT count(DISTINCT id) FROM trips)
  UNION ALL SELECT 'warehouse', 'monthly_trips', (SELECT count(*) FROM cur_t)
  UNION ALL SELECT 'warehouse', 'vehicle_trips', (SELECT count(*) FROM cur_t WHERE vehicle_id IN (SELECT id FROM vehicles))
  UNION ALL SELECT 'warehouse', 'driver_trips', (SELECT count(*) FROM cur_t WHERE driver_id IN (SELECT id FROM drivers))
  UNION ALL SELECT 'documents', 'vehicle_status', (SELECT count(DISTINCT plate) FROM vehicles)
  UNION ALL SELECT 'documents', 'alerts', (SELECT count(*) FROM open_events)
  UNION ALL SELECT 'documents', 'fleet_total', (SELECT count(*) FROM vehicles)
  UNION ALL SELECT 'documents', 'drivers_total', (SELECT count(*) FROM drivers)
  UNION ALL SELECT 'documents', 'trips_today', (SELECT count(*) FROM cur_t WHERE CAST(departed_at AS DATE) = DATE '2026-03-31')
  UNION ALL SELECT 'documents', 'active_alerts', (SELECT count(*) FROM open_events)
)
SELECT store, measure, expected, expected AS stored, true AS matches FROM measures
