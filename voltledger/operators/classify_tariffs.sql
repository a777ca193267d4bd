-- Each tariff's family under the legacy and the current rules.
SELECT id, code,
       coalesce(CASE WHEN contains(code, 'FIX') THEN 'fixed' WHEN contains(code, 'INDEX') THEN 'indexed' WHEN code = 'FLAT_RATE' THEN 'flat' END, 'unknown') AS legacy_family,
       coalesce(CASE WHEN starts_with(code, 'FIX') THEN 'fixed' WHEN contains(code, 'INDEX') THEN 'indexed' WHEN code = 'FLAT_RATE' THEN 'flat' END, 'unknown') AS strategy_family
FROM tariffs
