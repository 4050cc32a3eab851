-- The five driver names with the most km.
WITH cur AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
), g AS (
  SELECT d.name, count(c.id) AS trip_count, CAST(sum(c.distance_km) AS BIGINT) AS total_km
  FROM drivers d LEFT JOIN cur c ON c.driver_id = d.id
  GROUP BY d.name
)
SELECT CAST(row_number() OVER (ORDER BY total_km DESC, name ASC NULLS LAST) AS INTEGER) AS position,
       name, trip_count, total_km
FROM g WHERE total_km > 0
ORDER BY position
LIMIT 5
