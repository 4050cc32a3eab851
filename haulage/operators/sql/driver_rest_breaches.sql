WITH t AS (
    SELECT DISTINCT ON (id) * FROM trips ORDER BY id, received_at DESC
), v AS (
    SELECT id, driver_id, departed_at,
           max({'at': arrives_at, 'id': id}) OVER (
               PARTITION BY driver_id ORDER BY departed_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS last
    FROM t WHERE driver_id IS NOT NULL AND departed_at < arrives_at
)
SELECT id AS trip_id, driver_id, departed_at, last.id AS previous_trip_id, last.at AS free_from,
       (epoch_us(departed_at) - epoch_us(last.at)) / 3.6e9 AS rest_hours
FROM v WHERE epoch_us(departed_at) - epoch_us(last.at) < 11 * 3600000000
