WITH t AS (
    SELECT DISTINCT ON (id) * FROM trips ORDER BY id, received_at DESC
), v AS (
    SELECT id, vehicle_id, departed_at, arrives_at FROM t
    WHERE departed_at < arrives_at AND vehicle_id IN (SELECT id FROM vehicles)
), m AS (
    SELECT id, vehicle_id, month, greatest(departed_at, month) AS a, least(arrives_at, month + INTERVAL 1 MONTH) AS b
    FROM v, unnest(generate_series(date_trunc('month', departed_at), arrives_at, INTERVAL 1 MONTH)) AS g(month)
    WHERE greatest(departed_at, month) < arrives_at
), cuts AS (
    SELECT DISTINCT vehicle_id, month, unnest([a, b]) AS x FROM m
), spans AS (
    SELECT *, lead(x) OVER (PARTITION BY vehicle_id, month ORDER BY x) AS y FROM cuts
), depth AS (
    SELECT s.vehicle_id, s.month, s.x, s.y, count(*) AS n
    FROM spans s JOIN m ON m.vehicle_id = s.vehicle_id AND m.month = s.month AND m.a <= s.x AND m.b >= s.y
    WHERE s.y IS NOT NULL GROUP BY ALL
), busy AS (
    SELECT vehicle_id, month, sum(epoch_us(y) - epoch_us(x)) / 3.6e9 AS busy,
           coalesce(sum(epoch_us(y) - epoch_us(x)) FILTER (n > 1), 0) / 3.6e9 AS twice
    FROM depth GROUP BY ALL
)
SELECT vehicle_id, strftime(month, '%Y-%m') AS month, count(*) AS trips, any_value(busy)::DOUBLE AS busy_hours,
       any_value(twice)::DOUBLE AS double_booked_hours,
       (100 * any_value(busy) / (24 * day(last_day(month))))::DOUBLE AS busy_pct
FROM m JOIN busy USING (vehicle_id, month) GROUP BY vehicle_id, m.month
