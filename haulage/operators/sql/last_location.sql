-- Each vehicle's latest-departing trip destination, or Base without trips.
WITH cur AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
), dep AS (
  SELECT vehicle_id, id, destination FROM cur WHERE vehicle_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY departed_at DESC NULLS LAST, id DESC) = 1
)
SELECT v.id AS vehicle_id,
       CASE WHEN dep.vehicle_id IS NULL THEN 'Base' ELSE dep.destination END AS location,
       dep.id AS trip_id
FROM vehicles v LEFT JOIN dep ON dep.vehicle_id = v.id
ORDER BY vehicle_id
