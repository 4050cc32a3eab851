-- Per vehicle type since 2026-03-01 00:00: vehicles, trips, mean l/100 km and mean cost per km.
WITH cur AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
)
SELECT v.vehicle_type,
       count(DISTINCT v.id) AS vehicle_count,
       count(*) AS trip_count,
       CAST(round(avg(c.fuel_liters * 100 / NULLIF(c.distance_km, 0)), 2) AS DOUBLE) AS avg_l_per_100km,
       CAST(round(avg(c.fuel_cost / NULLIF(c.distance_km, 0)), 2) AS DOUBLE) AS avg_cost_per_km
FROM cur c JOIN vehicles v ON v.id = c.vehicle_id
WHERE c.departed_at >= TIMESTAMP '2026-03-01 00:00:00'
GROUP BY v.vehicle_type
ORDER BY avg_l_per_100km ASC NULLS FIRST
