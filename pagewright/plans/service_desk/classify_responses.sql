WITH c AS (
  SELECT request_id, kind, attempt::INTEGER AS attempt, status_code, body, transport_error,
         coalesce(status_code BETWEEN 200 AND 299, false) AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS success
  FROM replies
),
cl AS (
  SELECT request_id, kind, attempt, status_code, success,
         CASE WHEN success THEN json_extract_string(body, '$.message') END AS message,
         CASE WHEN success AND kind = 'incident' THEN coalesce(json_extract(body, '$.incident_data')::VARCHAR, '{}') END AS incident_data,
         CASE WHEN success AND kind = 'callback' THEN json_extract_string(body, '$.contactId') END AS contact_id,
         CASE WHEN success AND kind = 'callback' THEN json_extract(body, '$.data')::VARCHAR END AS data,
         CASE WHEN success THEN NULL
              WHEN status_code IS NULL THEN 'Request error: ' || coalesce(transport_error, '')
              WHEN NOT (status_code BETWEEN 200 AND 299) THEN 'HTTP error ' || status_code::VARCHAR || ': ' || coalesce(body, '')
              ELSE 'Unexpected error: reply body is not a JSON object: ' || coalesce(body, '') END AS error
  FROM c
)
SELECT request_id, kind, attempt, success, message, incident_data, contact_id, data, error FROM cl
