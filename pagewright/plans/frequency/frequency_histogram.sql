WITH counts AS (
  SELECT corpus, word, count(*)::BIGINT AS frequency
  FROM (SELECT corpus, unnest(list_filter(string_split(regexp_replace(lower(regexp_replace(line, '[^A-Za-z0-9\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' '), lambda x: x <> '')) AS word FROM text_lines)
  GROUP BY corpus, word
),
stops AS (SELECT DISTINCT lower(trim(word)) AS word FROM stop_words WHERE word IS NOT NULL),
content AS (SELECT * FROM counts WHERE word NOT IN (SELECT word FROM stops)),
x AS (SELECT corpus, log10(frequency::DOUBLE) AS x FROM content),
r0 AS (SELECT corpus, min(x) AS lo0, max(x) AS hi0 FROM x GROUP BY corpus),
r AS (SELECT corpus,
             CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
b AS (SELECT corpus, least(floor((x - lo) / (hi - lo) * 10)::INTEGER + 1, 10) AS bin
      FROM x JOIN r USING (corpus)),
n AS (SELECT corpus, bin, count(*)::BIGINT AS words FROM b GROUP BY corpus, bin),
g AS (SELECT corpus, lo, hi, unnest(range(1, 11))::INTEGER AS bin FROM r)
SELECT g.corpus, g.bin, lo + (g.bin - 1) * ((hi - lo) / 10) AS bin_low,
       lo + g.bin * ((hi - lo) / 10) AS bin_high, coalesce(n.words, 0)::BIGINT AS words
FROM g LEFT JOIN n ON g.corpus = n.corpus AND g.bin = n.bin
