-- vehicle_360 rows of the plate whose vehicles have the most trips, ranked fleet-wide first.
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
), cur AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
), tot AS (
  SELECT vehicle_id, count(*) AS trip_count, CAST(sum(distance_km) AS BIGINT) AS total_km,
         CAST(sum(fuel_cost) AS DECIMAL(20,2)) AS total_cost
  FROM cur WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
), cpk AS (
  SELECT *, CAST(sign(c) * sign(total_km) * ((2 * abs(c) + abs(total_km)) // (2 * abs(NULLIF(total_km, 0)))) AS DOUBLE) / 100 AS cost_per_km
  FROM (SELECT *, CAST(total_cost * 100 AS HUGEINT) AS c FROM tot)
), rk AS (
  SELECT vehicle_id, CAST(rank() OVER (ORDER BY cost_per_km ASC NULLS FIRST) AS INTEGER) AS efficiency_rank
  FROM cpk WHERE total_km > 0
), dep AS (
  SELECT vehicle_id, destination FROM cur WHERE vehicle_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY departed_at DESC NULLS LAST, id DESC) = 1
), rec AS (
  SELECT vehicle_id, list(id ORDER BY departed_at DESC NULLS LAST, id DESC) AS ids FROM (
    SELECT * FROM cur WHERE vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY departed_at DESC NULLS LAST, id DESC) <= 5
  ) GROUP BY vehicle_id
), al AS (
  SELECT vehicle_id, list(event_id ORDER BY event_id) AS ids FROM oa WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
), busiest AS (
  SELECT v.plate FROM vehicles v JOIN cur c ON c.vehicle_id = v.id
  WHERE v.plate IS NOT NULL
  GROUP BY v.plate ORDER BY count(*) DESC, v.plate LIMIT 1
), full_view AS (
SELECT v.id AS vehicle_id, v.plate, v.model, v.vehicle_type, v.status,
       coalesce(cpk.trip_count, 0) AS trip_count, cpk.total_km, cpk.total_cost, cpk.cost_per_km,
       rk.efficiency_rank,
       CASE WHEN dep.vehicle_id IS NULL THEN 'Base' ELSE dep.destination END AS location,
       coalesce(rec.ids, CAST([] AS BIGINT[])) AS recent_trip_ids,
       coalesce(al.ids, CAST([] AS BIGINT[])) AS open_alert_ids
FROM vehicles v
LEFT JOIN cpk ON cpk.vehicle_id = v.id LEFT JOIN rk ON rk.vehicle_id = v.id
LEFT JOIN dep ON dep.vehicle_id = v.id LEFT JOIN rec ON rec.vehicle_id = v.id
LEFT JOIN al ON al.vehicle_id = v.id
)
SELECT * FROM full_view WHERE plate IN (SELECT plate FROM busiest)
ORDER BY vehicle_id
