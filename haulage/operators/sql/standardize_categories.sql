WITH known(table_name, column_name, category) AS (
    VALUES ('vehicles', 'status', 'Disponível'), ('vehicles', 'status', 'Em viagem'), ('vehicles', 'status', 'Manutenção'),
           ('vehicles', 'vehicle_type', 'Caminhão'), ('vehicles', 'vehicle_type', 'Van'), ('vehicles', 'vehicle_type', 'Utilitário'),
           ('vehicle_events', 'priority', 'Baixa'), ('vehicle_events', 'priority', 'Média'), ('vehicle_events', 'priority', 'Alta'),
           ('vehicle_events', 'event_kind', 'Manutenção Preventiva'), ('vehicle_events', 'event_kind', 'Revisão Completa'),
           ('vehicle_events', 'event_kind', 'Troca de Óleo'), ('vehicle_events', 'event_kind', 'Alerta de Combustível'),
           ('vehicle_events', 'event_kind', 'Excesso de Velocidade'), ('vehicle_events', 'event_kind', 'Parada Não Programada')
), stored AS (
    SELECT 'vehicles' AS table_name, 'status' AS column_name, status AS stored_value FROM vehicles
    UNION ALL SELECT 'vehicles', 'vehicle_type', vehicle_type FROM vehicles
    UNION ALL SELECT 'vehicle_events', 'priority', priority FROM vehicle_events
    UNION ALL SELECT 'vehicle_events', 'event_kind', event_kind FROM vehicle_events
), counted AS (
    SELECT table_name, column_name, stored_value, count(*) AS rows
    FROM stored WHERE stored_value IS NOT NULL GROUP BY ALL
)
SELECT c.table_name, c.column_name, c.stored_value, k.category, c.rows
FROM counted c LEFT JOIN known k
  ON k.table_name = c.table_name AND k.column_name = c.column_name
 AND lower(strip_accents(nfc_normalize(k.category)))
   = trim(regexp_replace(lower(strip_accents(nfc_normalize(c.stored_value))), '[\s\p{Z}]+', ' ', 'g'))
