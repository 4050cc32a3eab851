-- Cost and km of the month containing 2026-03-31 18:00:00, or no row.
WITH cur AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
)
SELECT strftime(departed_at, '%Y-%m') AS month,
       CAST(sum(fuel_cost) AS DECIMAL(20,2)) AS total_cost,
       CAST(sum(distance_km) AS BIGINT) AS total_km
FROM cur
WHERE strftime(departed_at, '%Y-%m') = '2026-03'
GROUP BY 1
