-- On-trip vehicles with the details of their latest-departing trip.
WITH cur AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
), dep AS (
  SELECT * FROM cur WHERE vehicle_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY departed_at DESC NULLS LAST, id DESC) = 1
)
SELECT v.id AS vehicle_id, dep.id AS trip_id, dep.origin, dep.destination, dep.arrives_at AS eta,
       CAST(dep.cargo_kg AS VARCHAR) || ' kg' AS cargo, dep.driver_id, d.name AS driver_name
FROM vehicles v LEFT JOIN dep ON dep.vehicle_id = v.id LEFT JOIN drivers d ON d.id = dep.driver_id
WHERE v.status = 'Em viagem'
ORDER BY vehicle_id
