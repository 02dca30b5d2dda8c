SELECT request_id,
       CASE WHEN coalesce(length(regexp_replace(phone_number, '[^\p{Nd}]', '', 'g')), 0) >= 10 THEN regexp_replace(phone_number, '[^\p{Nd}]', '', 'g') ELSE '9999999999' END AS phone_number,
       coalesce(length(regexp_replace(phone_number, '[^\p{Nd}]', '', 'g')), 0) >= 10 AS phone_valid,
       CAST(coalesce(skill, 4354630) AS INTEGER) AS skill,
       json_object('phoneNumber', CASE WHEN coalesce(length(regexp_replace(phone_number, '[^\p{Nd}]', '', 'g')), 0) >= 10 THEN regexp_replace(phone_number, '[^\p{Nd}]', '', 'g') ELSE '9999999999' END,
                   'skill', CAST(coalesce(skill, 4354630) AS INTEGER)) AS payload
FROM (SELECT DISTINCT * FROM callbacks)
