-- Trips departing on 2026-03-31 and their km.
WITH cur AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
)
SELECT count(*) AS trips_today, CAST(coalesce(sum(distance_km), 0) AS BIGINT) AS km_today
FROM cur
WHERE departed_at >= TIMESTAMP '2026-03-31 00:00:00' AND departed_at < TIMESTAMP '2026-04-01 00:00:00'
