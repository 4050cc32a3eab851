-- Per vehicle with usable trips: litres per 100 km (ratio of sums) against the rating.
WITH cur AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
), t AS (
  SELECT vehicle_id, count(*) AS trip_count, sum(distance_km) AS km, sum(fuel_liters) AS liters
  FROM cur WHERE distance_km > 0 AND fuel_liters IS NOT NULL AND vehicle_id IS NOT NULL
  GROUP BY vehicle_id
), r AS (
  SELECT v.id AS vehicle_id, v.plate, v.model, v.rated_consumption, t.trip_count,
         CAST(t.liters AS DECIMAL(38,10)) * 100 / t.km AS actual
  FROM vehicles v JOIN t ON t.vehicle_id = v.id
)
SELECT vehicle_id, plate, model, rated_consumption, trip_count,
       CAST(round(actual, 2) AS DOUBLE) AS actual_l_per_100km,
       CAST(round((actual - rated_consumption) * 100 / NULLIF(rated_consumption, 0), 1) AS DOUBLE) AS excess_pct
FROM r
ORDER BY excess_pct DESC NULLS LAST, vehicle_id
