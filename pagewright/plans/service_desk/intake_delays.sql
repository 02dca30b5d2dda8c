WITH d AS (SELECT (epoch_us(received_at) - epoch_us(submitted_at)) / 1e6 AS delay FROM incidents),
b AS (
  SELECT CASE WHEN delay < 60 THEN 'under 1 minute' WHEN delay < 3600 THEN 'under 1 hour'
              WHEN delay < 86400 THEN 'under 1 day' ELSE '1 day or more' END AS band, delay
  FROM d
)
SELECT band, count(*)::BIGINT AS copies, count(*) / (SELECT count(*) FROM incidents)::DOUBLE AS share,
       max(delay) AS max_delay_seconds
FROM b GROUP BY band
