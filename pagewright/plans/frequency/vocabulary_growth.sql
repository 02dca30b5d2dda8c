WITH stops AS (SELECT DISTINCT lower(trim(word)) AS word FROM stop_words WHERE word IS NOT NULL),
lines AS (SELECT DISTINCT corpus, file_path, line_no, list_filter(string_split(regexp_replace(lower(regexp_replace(line, '[^A-Za-z0-9\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' '), lambda x: x <> '') AS toks FROM text_lines),
p AS (SELECT corpus, file_path, line_no, toks, unnest(range(1, len(toks) + 1)) AS i FROM lines),
w AS (SELECT corpus, toks[i] AS word, row_number() OVER (PARTITION BY corpus ORDER BY file_path, line_no, i) AS place
      FROM p WHERE toks[i] NOT IN (SELECT word FROM stops)),
n AS (SELECT corpus, place, row_number() OVER (PARTITION BY corpus, word ORDER BY place) = 1 AS new FROM w),
r AS (SELECT corpus, place, sum(new::INTEGER) OVER (PARTITION BY corpus ORDER BY place) AS met,
             max(place) OVER (PARTITION BY corpus) AS last FROM n)
SELECT corpus, place AS words, met::BIGINT AS distinct_words FROM r WHERE place % 1000 = 0 OR place = last
