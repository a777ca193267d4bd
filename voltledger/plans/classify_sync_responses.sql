-- Classification of each regulator answer.
SELECT request_id, attempt,
       CASE WHEN response_status IN (201, 409) THEN 'success' ELSE 'failed' END AS sync_status,
       CASE WHEN response_status = 201 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.erse_id') = 'VARCHAR' THEN json_extract_string(body, '$.erse_id')
                WHEN response_status = 409 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.existing_id') = 'VARCHAR' THEN json_extract_string(body, '$.existing_id') END AS erse_external_id,
       coalesce(response_status = 409, false) AS already_synced,
       coalesce(response_status >= 500, true) AS retryable
FROM sync_responses
