SELECT request_id, received_at, len(e) = 0 AS valid, e AS errors,
       CASE WHEN len(e) = 0 THEN CASE WHEN subject IS NULL OR subject = ''
       THEN json_object('email', email, 'incident_type', incident_type, 'symptom', symptom, 'urgency', coalesce(urgency, 'Medium'),
                        'impact', impact, 'category', category, 'service', service, 'source', coalesce(source, 'Chat'))
       ELSE json_object('email', email, 'incident_type', incident_type, 'symptom', symptom, 'urgency', coalesce(urgency, 'Medium'),
                        'impact', impact, 'category', category, 'service', service, 'source', coalesce(source, 'Chat'), 'subject', subject) END END AS payload
FROM (SELECT *, list_filter([
    CASE WHEN email IS NULL THEN 'missing:email' END,
    CASE WHEN incident_type IS NULL THEN 'missing:incident_type' WHEN incident_type NOT IN ('Laptop Issues', 'Desktop Issues', 'Printer – Paper Jam', 'Printer – Offline', 'Password Reset', 'Account Locked', 'VPN Access', 'Email Delivery', 'Software Install', 'Monitor – No Signal', 'Network Slow', 'Phone Setup', 'Access Request') THEN 'invalid:incident_type' END,
    CASE WHEN symptom IS NULL THEN 'missing:symptom' END,
    CASE WHEN urgency NOT IN ('Low', 'Medium', 'High') THEN 'invalid:urgency' END,
    CASE WHEN impact IS NULL THEN 'missing:impact' WHEN impact NOT IN ('Low', 'Medium', 'High', 'Critical') THEN 'invalid:impact' END,
    CASE WHEN category IS NULL THEN 'missing:category' WHEN category NOT IN ('Writer Pro', 'Sheet Studio', 'Mail Desk', 'Slide Maker') THEN 'invalid:category' END,
    CASE WHEN service IS NULL THEN 'missing:service' WHEN service NOT IN ('Software', 'Hardware', 'Network', 'Support') THEN 'invalid:service' END,
    CASE WHEN source NOT IN ('Chat', 'Phone', 'Self Service', 'Email') THEN 'invalid:source' END
  ], lambda x: x IS NOT NULL) AS e FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM incidents) WHERE rn = 1))
