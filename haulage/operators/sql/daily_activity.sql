-- Trips and km per departure day, each trip id with its earliest-received version.
WITH first AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at) = 1
)
SELECT CAST(departed_at AS DATE) AS day, count(*) AS trips,
       CAST(coalesce(sum(distance_km), 0) AS BIGINT) AS km
FROM first WHERE departed_at IS NOT NULL
GROUP BY 1 ORDER BY 1
