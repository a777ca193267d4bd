-- Holders in Spain or Portugal, country compared exactly.
SELECT id, fiscal_id, full_name, country FROM holders WHERE country IN ('ES', 'PT')
