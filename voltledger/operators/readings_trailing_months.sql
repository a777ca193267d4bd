-- Readings at or after six months before 2026-03-15 12:00, compared as a timestamp.
SELECT DISTINCT id, contract_id, reading_date, kwh_consumed, source FROM meter_readings WHERE CAST(reading_date AS TIMESTAMP) >= TIMESTAMP '2026-03-15 12:00:00' - INTERVAL 6 MONTH
