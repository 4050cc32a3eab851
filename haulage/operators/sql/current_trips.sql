-- Current version of each trip id (latest received_at) and its number of versions.
SELECT id, vehicle_id, driver_id, departed_at, arrives_at, origin, destination, distance_km,
       fuel_liters, fuel_cost, cargo_kg, received_at, versions
FROM (
  SELECT t.*, count(*) OVER (PARTITION BY id) AS versions,
         row_number() OVER (PARTITION BY id ORDER BY received_at DESC) AS rn
  FROM trips t
) WHERE rn = 1
ORDER BY id
