-- Rows whose departure is over 2 days behind the latest departure received strictly earlier.
WITH r AS (SELECT DISTINCT ON (id, received_at) * FROM trips),
per AS (SELECT received_at, max(departed_at) AS m FROM r GROUP BY received_at),
pre AS (
  SELECT received_at,
         max(m) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM per
)
SELECT r.id AS trip_id, r.departed_at, r.received_at, pre.seen - INTERVAL 2 DAY AS bound
FROM r JOIN pre ON pre.received_at = r.received_at
WHERE r.departed_at < pre.seen - INTERVAL 2 DAY
ORDER BY r.received_at, r.id
