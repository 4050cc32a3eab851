WITH t AS (
    SELECT DISTINCT ON (id) * FROM trips ORDER BY id, received_at DESC
), r AS (
    SELECT trim(regexp_replace(lower(strip_accents(origin)), '[\s\p{Z}]+', ' ', 'g')) AS origin,
           trim(regexp_replace(lower(strip_accents(destination)), '[\s\p{Z}]+', ' ', 'g')) AS destination,
           distance_km, fuel_cost, epoch_us(arrives_at) - epoch_us(departed_at) AS micros
    FROM t
)
SELECT origin, destination, count(*) AS trip_count, sum(distance_km) AS total_km, sum(fuel_cost) AS total_cost,
       CASE WHEN sum(distance_km) <> 0
            THEN round(sum(fuel_cost)::DECIMAL(38, 2)::DOUBLE / sum(distance_km), 2) END AS cost_per_km,
       median(micros) FILTER (micros > 0) / 3.6e9 AS median_hours
FROM r GROUP BY origin, destination
