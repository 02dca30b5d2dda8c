WITH req AS (
  SELECT DISTINCT request_id, 'incident' AS kind FROM incidents
  UNION SELECT DISTINCT request_id, 'callback' AS kind FROM callbacks
)
SELECT DISTINCT r.request_id, r.kind, r.attempt::INTEGER AS attempt
FROM replies r ANTI JOIN req ON r.request_id = req.request_id AND r.kind = req.kind
