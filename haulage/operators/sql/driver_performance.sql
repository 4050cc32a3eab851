-- Per exact driver name: trips, km, cost and exact half-up cost per km.
WITH cur AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
), g AS (
  SELECT d.name, count(c.id) AS trip_count,
         CAST(sum(c.distance_km) AS BIGINT) AS total_km,
         CAST(sum(c.fuel_cost) AS DECIMAL(20,2)) AS total_cost
  FROM drivers d LEFT JOIN cur c ON c.driver_id = d.id
  GROUP BY d.name
), r AS (SELECT *, CAST(total_cost * 100 AS HUGEINT) AS c FROM g)
SELECT name, trip_count, total_km, total_cost,
       CAST(sign(c) * sign(total_km) * ((2 * abs(c) + abs(total_km)) // (2 * abs(NULLIF(total_km, 0)))) AS DOUBLE) / 100 AS cost_per_km
FROM r
ORDER BY total_km DESC NULLS LAST
