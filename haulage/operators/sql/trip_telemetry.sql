WITH t AS (
    SELECT DISTINCT ON (id) * FROM trips ORDER BY id, received_at DESC
), r AS (
    SELECT DISTINCT ON (id) * FROM telemetry ORDER BY id, received_at
), owned AS (
    SELECT r.*, (
        SELECT max({'departed_at': t.departed_at, 'id': t.id, 'arrives_at': t.arrives_at})
        FROM t WHERE t.vehicle_id = r.vehicle_id AND t.departed_at <= r.measured_at
    ) AS trip
    FROM r
)
SELECT trip.id AS trip_id, vehicle_id, count(*) AS readings, max(speed_kmh) AS top_speed_kmh,
       max(engine_temp) FILTER (engine_temp <> -40) AS top_engine_temp,
       first(fuel_level ORDER BY measured_at, id) FILTER (fuel_level <> 255) AS start_fuel,
       last(fuel_level ORDER BY measured_at, id) FILTER (fuel_level <> 255) AS end_fuel
FROM owned
WHERE trip.arrives_at >= measured_at
GROUP BY trip.id, vehicle_id
