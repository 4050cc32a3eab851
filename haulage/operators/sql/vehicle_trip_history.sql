-- Trips of the plate whose vehicles have the most trips, newest departure first.
WITH cur AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
), p AS (
  SELECT v.plate FROM vehicles v JOIN cur c ON c.vehicle_id = v.id
  WHERE v.plate IS NOT NULL
  GROUP BY v.plate ORDER BY count(*) DESC, v.plate LIMIT 1
)
SELECT c.id AS trip_id, c.vehicle_id, c.departed_at, c.arrives_at, c.origin, c.destination,
       c.distance_km, c.fuel_cost, d.name AS driver_name
FROM cur c LEFT JOIN drivers d ON d.id = c.driver_id
WHERE c.vehicle_id IN (SELECT id FROM vehicles WHERE plate IN (SELECT plate FROM p))
ORDER BY c.departed_at DESC NULLS LAST, c.id DESC
