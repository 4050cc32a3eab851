-- The five best-paid drivers, NULL salaries first, ties by id.
SELECT CAST(row_number() OVER (ORDER BY salary DESC NULLS FIRST, id) AS INTEGER) AS position,
       id AS driver_id, name, salary
FROM drivers
ORDER BY position
LIMIT 5
