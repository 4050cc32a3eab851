-- The dashboard document under the key 'dashboard'.
WITH ev AS (
  SELECT * EXCLUDE (any_resolved, rn), CASE WHEN any_resolved THEN true ELSE resolved END AS folded
  FROM (
    SELECT e.*, bool_or(resolved) OVER (PARTITION BY id) AS any_resolved,
           row_number() OVER (PARTITION BY id ORDER BY received_at DESC) AS rn
    FROM vehicle_events e
  ) WHERE rn = 1
), secs AS (
  SELECT ev.*, v.plate,
         CAST(floor((epoch_us(TIMESTAMP '2026-03-31 18:00:00') - epoch_us(ev.occurred_at)) / 1000000.0) AS BIGINT) AS open_seconds
  FROM ev LEFT JOIN vehicles v ON v.id = ev.vehicle_id
  WHERE ev.folded = false
), parts AS (
  SELECT secs.*, CAST(floor(open_seconds / 86400.0) AS BIGINT) AS days,
         open_seconds - CAST(floor(open_seconds / 86400.0) AS BIGINT) * 86400 AS rest
  FROM secs
), oa AS (
  SELECT id AS event_id, vehicle_id, plate, event_kind, priority, description,
         occurred_at AS created_at,
         CASE WHEN open_seconds IS NULL THEN NULL
              WHEN days = 0 THEN printf('%d:%02d:%02d', rest // 3600, (rest % 3600) // 60, rest % 60)
              ELSE printf('%d %s, %d:%02d:%02d', days, CASE WHEN abs(days) = 1 THEN 'day' ELSE 'days' END,
                          rest // 3600, (rest % 3600) // 60, rest % 60) END AS open_for,
         open_seconds, assignee, CAST([] AS VARCHAR[]) AS notes,
         CASE priority WHEN 'Alta' THEN {'color': '#FF0000', 'weight': 3}
                       WHEN 'Média' THEN {'color': '#FFA500', 'weight': 2}
                       WHEN 'Baixa' THEN {'color': '#008000', 'weight': 1} END AS priority_info
  FROM parts
), cur_t AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
), today AS (
  SELECT count(*) AS n, coalesce(sum(distance_km), 0) AS km FROM cur_t
  WHERE departed_at >= TIMESTAMP '2026-03-31 00:00:00' AND departed_at < TIMESTAMP '2026-04-01 00:00:00'
), vc AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE status = 'Disponível') AS available,
         count(*) FILTER (WHERE status = 'Em viagem') AS on_trip,
         count(*) FILTER (WHERE status = 'Manutenção') AS in_maintenance
  FROM vehicles
), ac AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE priority = 'Alta') AS high,
         count(*) FILTER (WHERE priority = 'Média') AS medium,
         count(*) FILTER (WHERE priority = 'Baixa') AS low
  FROM oa
), metrics AS (
  SELECT 'dashboard' AS doc_id, TIMESTAMP '2026-03-31 18:00:00' AS updated_at,
         vc.total AS fleet_total, (SELECT count(*) FROM drivers) AS drivers_total,
         vc.available, vc.on_trip, vc.in_maintenance,
         today.n AS trips_today, CAST(today.km AS BIGINT) AS km_today,
         {'total': ac.total, 'high': ac.high, 'medium': ac.medium, 'low': ac.low} AS active_alerts,
         CASE WHEN vc.total > 0 THEN CAST(round_even(CAST(100 * (vc.total - vc.in_maintenance) AS DECIMAL(38,18)) / vc.total, 1) AS DOUBLE) END AS fleet_efficiency
  FROM vc, today, ac
)
SELECT * FROM metrics WHERE doc_id = 'dashboard'
