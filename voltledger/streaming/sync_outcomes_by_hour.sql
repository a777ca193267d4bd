-- Finished registration attempts per UTC hour and status, with outages.
SELECT timezone('UTC', to_timestamp(floor(epoch(updated_at) / 3600) * 3600)) AS window_start, status,
       count(DISTINCT id) AS attempts,
       count(DISTINCT CASE WHEN response_status >= 500 OR response_status IS NULL THEN id END) AS outages
FROM sync_log WHERE version = 1
GROUP BY 1, 2
