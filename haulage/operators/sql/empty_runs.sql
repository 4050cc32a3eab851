WITH t AS (
    SELECT DISTINCT ON (id) * FROM trips ORDER BY id, received_at DESC
), r AS (
    SELECT id, vehicle_id, departed_at,
           trim(regexp_replace(lower(strip_accents(origin)), '[\s\p{Z}]+', ' ', 'g')) AS origin,
           trim(regexp_replace(lower(strip_accents(destination)), '[\s\p{Z}]+', ' ', 'g')) AS destination
    FROM t
), n AS (
    SELECT vehicle_id, destination AS from_city, lead(origin) OVER (PARTITION BY vehicle_id ORDER BY departed_at, id) AS to_city
    FROM r WHERE vehicle_id IS NOT NULL AND departed_at IS NOT NULL
)
SELECT from_city, to_city, count(*) AS runs, count(DISTINCT vehicle_id) AS vehicles,
       (SELECT count(*) FROM r WHERE origin = from_city AND destination = to_city) AS loaded_trips
FROM n WHERE from_city <> to_city GROUP BY from_city, to_city
