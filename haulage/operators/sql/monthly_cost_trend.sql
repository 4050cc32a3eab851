-- The six latest months with trips, with exact half-up ratios of their totals.
WITH cur AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
), m AS (
  SELECT strftime(departed_at, '%Y-%m') AS month,
         count(DISTINCT vehicle_id) AS active_vehicles,
         count(*) AS trip_count,
         CAST(sum(distance_km) AS BIGINT) AS total_km,
         CAST(sum(fuel_cost) AS DECIMAL(20,2)) AS total_cost
  FROM cur WHERE departed_at IS NOT NULL GROUP BY 1
), r AS (
  SELECT *, CAST(total_cost * 100 AS HUGEINT) AS c FROM m
)
SELECT month, active_vehicles, trip_count, total_km, total_cost,
       CAST(sign(c) * sign(total_km) * ((2 * abs(c) + abs(total_km)) // (2 * abs(NULLIF(total_km, 0)))) AS DOUBLE) / 100 AS cost_per_km,
       CAST(sign(c) * sign(trip_count) * ((2 * abs(c) + abs(trip_count)) // (2 * abs(NULLIF(trip_count, 0)))) AS DOUBLE) / 100 AS cost_per_trip
FROM r
ORDER BY month DESC
LIMIT 6
