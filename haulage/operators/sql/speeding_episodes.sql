WITH r AS (
    SELECT DISTINCT ON (id) * FROM telemetry ORDER BY id, received_at
), o AS (
    SELECT *, speed_kmh > 90 AS fast,
           lag(speed_kmh > 90) OVER w AS before_fast, lag(measured_at) OVER w AS before_at
    FROM r WHERE speed_kmh IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY measured_at, id)
), e AS (
    SELECT *, sum(CASE WHEN fast AND before_fast AND measured_at <= before_at + INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
              OVER (PARTITION BY vehicle_id ORDER BY measured_at, id) AS episode
    FROM o
)
SELECT first(id ORDER BY measured_at, id) AS first_reading_id, vehicle_id, min(measured_at) AS started_at,
       max(measured_at) AS ended_at, count(*) AS readings, max(speed_kmh) AS top_speed_kmh
FROM e WHERE fast GROUP BY vehicle_id, episode
