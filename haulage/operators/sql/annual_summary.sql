-- Years rolled up from months with trips, with an exact half-up cost per km.
WITH cur AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
), m AS (
  SELECT strftime(departed_at, '%Y-%m') AS month,
         sum(distance_km) AS total_km, sum(fuel_cost) AS total_cost
  FROM cur WHERE departed_at IS NOT NULL GROUP BY 1
), y AS (
  SELECT CAST(substr(month, 1, 4) AS INTEGER) AS year,
         CAST(sum(total_km) AS BIGINT) AS total_km,
         CAST(sum(total_cost) AS DECIMAL(20,2)) AS total_cost,
         count(DISTINCT month) AS months_active
  FROM m GROUP BY 1
), r AS (SELECT *, CAST(total_cost * 100 AS HUGEINT) AS c FROM y)
SELECT year, total_km, total_cost, months_active,
       CAST(sign(c) * sign(total_km) * ((2 * abs(c) + abs(total_km)) // (2 * abs(NULLIF(total_km, 0)))) AS DOUBLE) / 100 AS cost_per_km
FROM r
ORDER BY year DESC
