SELECT request_id, submitted_at, received_at, email, incident_type, subject, symptom, urgency, impact, category, service, source
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM incidents) WHERE rn = 1)
