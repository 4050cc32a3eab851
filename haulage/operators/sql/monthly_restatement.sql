WITH months AS (
    SELECT DISTINCT date_trunc('month', departed_at) AS m FROM trips WHERE departed_at IS NOT NULL
), closed AS (
    SELECT m, unnest(t) FROM (
        SELECT m, max_by(trips, received_at) AS t FROM months JOIN trips ON received_at < m + INTERVAL 1 MONTH GROUP BY m, id
    )
), latest AS (
    SELECT DISTINCT ON (id) * FROM trips ORDER BY id, received_at DESC
), c AS (
    SELECT m, count(*) AS n, sum(distance_km) AS km, sum(fuel_cost) AS cost
    FROM closed WHERE date_trunc('month', departed_at) = m GROUP BY m
), l AS (
    SELECT date_trunc('month', departed_at) AS m, count(*) AS n, sum(distance_km) AS km, sum(fuel_cost) AS cost
    FROM latest WHERE departed_at IS NOT NULL GROUP BY 1
)
SELECT strftime(m, '%Y-%m') AS month, coalesce(c.n, 0) AS trips_at_close, coalesce(l.n, 0) AS trips_now,
       coalesce(c.km, 0) AS km_at_close, coalesce(l.km, 0) AS km_now,
       coalesce(c.cost, 0) AS cost_at_close, coalesce(l.cost, 0) AS cost_now,
       coalesce(l.cost, 0) - coalesce(c.cost, 0) AS cost_change
FROM c FULL JOIN l USING (m)
