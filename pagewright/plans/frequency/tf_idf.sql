WITH t AS (
  SELECT file_path, unnest(list_filter(string_split(regexp_replace(lower(regexp_replace(line, '[^A-Za-z0-9\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' '), lambda x: x <> '')) AS word FROM text_lines
),
n AS (SELECT file_path, word, count(*) AS n FROM t GROUP BY file_path, word),
d AS (SELECT file_path, sum(n) AS doc_tokens FROM n GROUP BY file_path),
f AS (SELECT word, count(*) AS df FROM n GROUP BY word),
docs AS (SELECT count(DISTINCT file_path) AS n_docs FROM text_lines)
SELECT n.file_path, n.word, n.n / d.doc_tokens AS tf, ln(docs.n_docs::DOUBLE / f.df) AS idf,
       (n.n / d.doc_tokens) * ln(docs.n_docs::DOUBLE / f.df) AS tf_idf
FROM n JOIN d USING (file_path) JOIN f USING (word), docs
