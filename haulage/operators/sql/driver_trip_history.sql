-- Trips of the driver with the most trips (lowest id on ties), newest departure first.
WITH cur AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
), d AS (
  SELECT driver_id FROM cur WHERE driver_id IS NOT NULL
  GROUP BY driver_id ORDER BY count(*) DESC, driver_id LIMIT 1
)
SELECT c.id AS trip_id, c.driver_id, c.vehicle_id, v.plate, c.departed_at, c.origin,
       c.destination, c.distance_km, c.fuel_cost
FROM cur c LEFT JOIN vehicles v ON v.id = c.vehicle_id
WHERE c.driver_id IN (SELECT driver_id FROM d)
ORDER BY c.departed_at DESC NULLS LAST, c.id DESC
