-- Readings dated in 2026, the year of the run date 2026-03-15.
SELECT DISTINCT id, contract_id, reading_date, kwh_consumed, source FROM meter_readings WHERE reading_date >= DATE '2026-01-01' AND reading_date <= DATE '2026-12-31'
