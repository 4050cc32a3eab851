-- Trips arriving after 2026-03-31 18:00:00 of vehicles on a trip, with elapsed hours.
WITH cur AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
), j AS (
  SELECT c.id AS trip_id, c.vehicle_id, v.plate, v.model, c.origin, c.destination, c.departed_at,
         CAST(trunc((epoch_us(TIMESTAMP '2026-03-31 18:00:00') - epoch_us(c.departed_at)) / 3600000000.0) AS BIGINT) AS elapsed_hours
  FROM cur c JOIN vehicles v ON v.id = c.vehicle_id
  WHERE v.status = 'Em viagem' AND c.arrives_at > TIMESTAMP '2026-03-31 18:00:00'
)
SELECT trip_id, vehicle_id, plate, model, origin, destination, departed_at,
       CAST(CASE WHEN elapsed_hours < 0 THEN -((-elapsed_hours) % 24) ELSE elapsed_hours % 24 END AS INTEGER) AS hours_travelling,
       elapsed_hours
FROM j
ORDER BY departed_at DESC NULLS LAST, trip_id
