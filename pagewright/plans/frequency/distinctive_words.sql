WITH counts AS (
  SELECT corpus, word, count(*)::BIGINT AS frequency
  FROM (SELECT corpus, unnest(list_filter(string_split(regexp_replace(lower(regexp_replace(line, '[^A-Za-z0-9\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' '), lambda x: x <> '')) AS word FROM text_lines)
  GROUP BY corpus, word
),
stops AS (SELECT DISTINCT lower(trim(word)) AS word FROM stop_words WHERE word IS NOT NULL),
content AS (SELECT * FROM counts WHERE word NOT IN (SELECT word FROM stops)),
ct AS (SELECT corpus, sum(frequency) AS n_c FROM content GROUP BY corpus),
wt AS (SELECT word, sum(frequency) AS n_w FROM content GROUP BY word),
g AS (SELECT sum(frequency)::DOUBLE AS n FROM content),
s AS (
  SELECT c.corpus, c.word, c.frequency, (wt.n_w - c.frequency)::DOUBLE AS b, c.frequency::DOUBLE AS a,
         ct.n_c::DOUBLE AS n_c, g.n - ct.n_c AS n_o, g.n AS n
  FROM content c JOIN ct USING (corpus) JOIN wt USING (word), g
),
sc AS (
  SELECT corpus, word, frequency, b::BIGINT AS other_frequency,
         2 * (a * ln(a / (n_c * (a + b) / n)) + CASE WHEN b > 0 THEN b * ln(b / (n_o * (a + b) / n)) ELSE 0.0 END) AS log_likelihood
  FROM s WHERE n_o > 0 AND a * n_o > b * n_c
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY log_likelihood DESC, word ASC) AS rank FROM sc)
SELECT corpus, rank::INTEGER AS rank, word, frequency, other_frequency, log_likelihood FROM ranked WHERE rank <= 10
