-- Every recorded call once, with its payload if that is JSON, and whether it succeeded.
SELECT DISTINCT *, if(json_valid(body), body, NULL) AS payload,
       (http_status NOT BETWEEN 400 AND 599 AND payload IS NOT NULL) IS TRUE AS ok,
       if(json_type(payload) = 'ARRAY', json_array_length(payload), 1)::BIGINT AS record_count
FROM api_responses
