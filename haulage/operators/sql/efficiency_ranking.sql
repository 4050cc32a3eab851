-- Vehicle groups with km ranked by rounded cost per km, NULL cost first.
WITH cur AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
), g AS (
  SELECT v.plate, v.model, v.vehicle_type,
         count(c.id) AS trip_count,
         CAST(sum(c.distance_km) AS BIGINT) AS total_km,
         CAST(sum(c.fuel_cost) AS DECIMAL(20,2)) AS total_cost
  FROM vehicles v LEFT JOIN cur c ON c.vehicle_id = v.id
  GROUP BY v.plate, v.model, v.vehicle_type
), r AS (
  SELECT *, CAST(sign(c) * sign(total_km) * ((2 * abs(c) + abs(total_km)) // (2 * abs(NULLIF(total_km, 0)))) AS DOUBLE) / 100 AS cost_per_km
  FROM (SELECT *, CAST(total_cost * 100 AS HUGEINT) AS c FROM g)
  WHERE total_km > 0
)
SELECT plate, model, vehicle_type, trip_count, total_km, total_cost, cost_per_km,
       CAST(rank() OVER (ORDER BY cost_per_km ASC NULLS FIRST) AS INTEGER) AS efficiency_rank
FROM r
ORDER BY efficiency_rank
