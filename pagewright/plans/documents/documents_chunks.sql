WITH n AS (SELECT doc_id, trim(regexp_replace(text, '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ') AS nt FROM documents),
k AS (SELECT doc_id, nt, greatest(1, CAST(ceil((length(nt) - 150) / 1050.0) AS INTEGER)) AS k FROM n WHERE length(nt) > 0),
c AS (SELECT doc_id, nt, unnest(range(k)) AS i FROM k)
SELECT doc_id, CAST(i AS INTEGER) AS chunk_index, trim(substring(nt, CAST(i * 1050 + 1 AS BIGINT), 1200), ' ') AS content FROM c
