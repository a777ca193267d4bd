-- Readings dated in billing period 2026-02.
SELECT DISTINCT id, contract_id, reading_date, kwh_consumed, source FROM meter_readings WHERE reading_date >= DATE '2026-02-01' AND reading_date < DATE '2026-03-01'
