-- One row per reading id with its earliest arrival and the number of copies.
SELECT id, vehicle_id, measured_at, latitude, longitude, fuel_level, engine_temp, speed_kmh,
       received_at, copies
FROM (
  SELECT t.*, count(*) OVER (PARTITION BY id) AS copies,
         row_number() OVER (PARTITION BY id ORDER BY received_at) AS rn
  FROM telemetry t
) WHERE rn = 1
ORDER BY id
