-- Monthly trips, distinct vehicles and drivers, km, cost and mean cost per km.
WITH cur AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
)
SELECT strftime(departed_at, '%Y-%m') AS month,
       count(DISTINCT vehicle_id) AS active_vehicles,
       count(DISTINCT driver_id) AS active_drivers,
       count(*) AS trip_count,
       CAST(sum(distance_km) AS BIGINT) AS total_km,
       CAST(sum(fuel_cost) AS DECIMAL(20,2)) AS total_cost,
       CAST(round(avg(fuel_cost / NULLIF(distance_km, 0)), 2) AS DOUBLE) AS avg_cost_per_km
FROM cur
GROUP BY 1
ORDER BY month DESC NULLS LAST
