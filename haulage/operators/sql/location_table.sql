-- Numbered location table of the status documents by status weight and plate.
WITH cur AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
), dep AS (
  SELECT vehicle_id, destination FROM cur WHERE vehicle_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY departed_at DESC NULLS LAST, id DESC) = 1
), hi AS (
  SELECT c.vehicle_id, c.origin, c.destination, c.arrives_at, c.cargo_kg, c.driver_id, d.name AS driver_name
  FROM cur c LEFT JOIN drivers d ON d.id = c.driver_id WHERE c.vehicle_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.vehicle_id ORDER BY c.id DESC) = 1
), tel AS (
  SELECT vehicle_id, latitude, longitude, fuel_level, engine_temp FROM telemetry
  WHERE measured_at <= TIMESTAMP '2026-03-31 18:00:00'
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY measured_at DESC, id DESC) = 1
), vs AS (
  SELECT v.id AS vehicle_id, v.plate, v.model, v.status,
         CASE v.status WHEN 'Disponível' THEN {'color': 'verde', 'icon': '✅'}
                       WHEN 'Em viagem' THEN {'color': 'azul', 'icon': '🚛'}
                       WHEN 'Manutenção' THEN {'color': 'vermelho', 'icon': '🔧'} END AS status_info,
         TIMESTAMP '2026-03-31 18:00:00' AS updated_at,
         CASE WHEN dep.vehicle_id IS NULL THEN 'Base' ELSE dep.destination END AS location,
         tel.latitude, tel.longitude, v.odometer_km, v.odometer_km + 5000 AS next_service_km,
         tel.fuel_level, tel.engine_temp,
         CASE WHEN v.status = 'Em viagem' AND hi.vehicle_id IS NOT NULL THEN
           {'origin': hi.origin, 'destination': hi.destination, 'eta': hi.arrives_at,
            'cargo': CAST(hi.cargo_kg AS VARCHAR) || ' kg', 'driver_id': hi.driver_id,
            'driver_name': hi.driver_name} END AS current_trip
  FROM vehicles v LEFT JOIN dep ON dep.vehicle_id = v.id LEFT JOIN hi ON hi.vehicle_id = v.id
  LEFT JOIN tel ON tel.vehicle_id = v.id
), docs AS (
  SELECT * FROM vs WHERE plate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY plate ORDER BY vehicle_id DESC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY CASE status WHEN 'Disponível' THEN 1 WHEN 'Em viagem' THEN 2 WHEN 'Manutenção' THEN 3 ELSE 0 END, plate) AS INTEGER) AS row_no,
       coalesce(plate, 'N/A') AS plate, coalesce(status, 'N/A') AS status,
       coalesce(location, 'N/A') AS location,
       coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude,
       coalesce(fuel_level, 0) AS fuel_level,
       coalesce(current_trip.driver_name, 'N/A') AS driver_name,
       CASE WHEN status = 'Em viagem' THEN '0 km/h' ELSE 'Parado' END AS speed_text
FROM docs ORDER BY row_no
