-- Vehicles more than 5000 km past their last service odometer reading.
WITH ev AS (
  SELECT * FROM vehicle_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
), s AS (
  SELECT vehicle_id, max(odometer_km) AS last_km FROM ev
  WHERE event_kind IN ('Manutenção Preventiva', 'Revisão Completa') AND odometer_km IS NOT NULL
  GROUP BY vehicle_id
), k AS (
  SELECT v.id AS vehicle_id, v.plate, v.model, v.odometer_km,
         v.odometer_km - coalesce(s.last_km, v.odometer_km - 5000) AS km_since_service
  FROM vehicles v LEFT JOIN s ON s.vehicle_id = v.id
)
SELECT * FROM k WHERE km_since_service > 5000
ORDER BY km_since_service DESC, vehicle_id
