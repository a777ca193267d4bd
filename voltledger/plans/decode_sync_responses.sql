-- JSON payload logged for each regulator answer.
SELECT request_id, attempt, response_status, CASE WHEN response_status IS NULL THEN json_object('exception', error)
                WHEN json_valid(body) AND json_type(body) IN ('OBJECT', 'ARRAY') THEN body
                ELSE json_object('raw_response', body) END AS payload FROM sync_responses
