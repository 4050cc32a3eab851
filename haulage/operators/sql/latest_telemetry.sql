-- Each vehicle's newest reading measured at or before 2026-03-31 18:00:00.
SELECT vehicle_id, id AS reading_id, measured_at, latitude, longitude, fuel_level, engine_temp, speed_kmh
FROM telemetry
WHERE measured_at <= TIMESTAMP '2026-03-31 18:00:00'
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY measured_at DESC, id DESC) = 1
ORDER BY vehicle_id
