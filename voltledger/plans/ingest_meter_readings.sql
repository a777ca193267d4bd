-- Readings accepted into the readings store.
SELECT DISTINCT id, contract_id, reading_date, kwh_consumed, source, created_at
FROM meter_readings
WHERE contract_id IN (SELECT id FROM contracts) AND reading_date IS NOT NULL AND kwh_consumed IS NOT NULL
  AND source IN ('smart_meter', 'manual', 'estimate')
