WITH r AS (
  SELECT *, sha256(path) AS doc_id, coalesce(nullif(lower(ext), ''), 'bin') AS e,
         coalesce(octet_length(image_bytes), 0)::BIGINT AS byte_length,
         printf('%04d', page_num) AS p4
  FROM raw_images
),
n AS (
  SELECT *, CASE WHEN image_kind = 'embedded' THEN 'p' || p4 || '_embedded_' || coalesce(image_index::VARCHAR, '') || '.' || e
                 ELSE 'page_' || p4 || '.png' END AS image_name
  FROM r
),
img AS (
  SELECT CASE WHEN image_kind = 'embedded'
              THEN sha256(doc_id || '||' || page_num::VARCHAR || '||embedded||' || coalesce(xref::VARCHAR, '') || '||' || image_name || '||' || byte_length::VARCHAR)
              ELSE sha256(doc_id || '||' || page_num::VARCHAR || '||page_render||' || image_name || '||' || byte_length::VARCHAR) END AS image_id,
         doc_id, page_num::INTEGER AS page_num, image_kind, image_name, p4,
         CASE WHEN image_kind <> 'embedded' THEN 'image/png' WHEN e = 'png' THEN 'image/png' WHEN e IN ('jpg', 'jpeg') THEN 'image/jpeg' ELSE 'application/octet-stream' END AS image_mime,
         coalesce(width, 0)::INTEGER AS width, coalesce(height, 0)::INTEGER AS height, byte_length, image_bytes
  FROM n
)
SELECT image_id, doc_id, page_num, image_kind, image_name, image_mime, width, height, byte_length FROM img
