-- Events folded per id: latest version's fields, resolved if any version was.
SELECT id, vehicle_id, event_kind, occurred_at, description, priority,
       CASE WHEN any_resolved THEN true ELSE resolved END AS resolved,
       odometer_km, assignee, received_at,
       coalesce(last_open > first_resolved, false) AS ever_reopened
FROM (
  SELECT e.*,
         bool_or(resolved) OVER w AS any_resolved,
         min(CASE WHEN resolved THEN received_at END) OVER w AS first_resolved,
         max(CASE WHEN NOT resolved THEN received_at END) OVER w AS last_open,
         row_number() OVER (PARTITION BY id ORDER BY received_at DESC) AS rn
  FROM vehicle_events e
  WINDOW w AS (PARTITION BY id)
) WHERE rn = 1
ORDER BY id
