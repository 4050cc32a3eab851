-- On-trip vehicles with the details of their highest-id trip.
WITH cur AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
), hi AS (
  SELECT * FROM cur WHERE vehicle_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY id DESC) = 1
)
SELECT v.id AS vehicle_id, hi.id AS trip_id, hi.origin, hi.destination, hi.arrives_at AS eta,
       CAST(hi.cargo_kg AS VARCHAR) || ' kg' AS cargo, hi.driver_id, d.name AS driver_name
FROM vehicles v LEFT JOIN hi ON hi.vehicle_id = v.id LEFT JOIN drivers d ON d.id = hi.driver_id
WHERE v.status = 'Em viagem'
ORDER BY vehicle_id
