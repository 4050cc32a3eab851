-- Open alerts per non-NULL priority value, largest first.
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
)
SELECT priority, count(*) AS alert_count FROM oa WHERE priority IS NOT NULL
GROUP BY priority ORDER BY alert_count DESC, priority
