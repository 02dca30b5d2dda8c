WITH stops AS (SELECT DISTINCT lower(trim(word)) AS word FROM stop_words WHERE word IS NOT NULL),
lines AS (SELECT corpus, list_filter(string_split(regexp_replace(lower(regexp_replace(line, '[^A-Za-z0-9\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' '), lambda x: x <> '') AS toks FROM text_lines),
pairs AS (SELECT corpus, toks, unnest(range(1, len(toks))) AS i FROM lines),
f AS (SELECT corpus, toks[i] AS w1, toks[i + 1] AS w2, count(*) AS f FROM pairs GROUP BY ALL),
t AS (SELECT *, (sum(f) OVER (PARTITION BY corpus, w1))::DOUBLE AS a, (sum(f) OVER (PARTITION BY corpus, w2))::DOUBLE AS b,
             (sum(f) OVER (PARTITION BY corpus))::DOUBLE AS n FROM f),
s AS (SELECT *, 2 * (f * ln(f / (a * b / n))
                     + CASE WHEN a > f THEN (a - f) * ln((a - f) / (a * (n - b) / n)) ELSE 0 END
                     + CASE WHEN b > f THEN (b - f) * ln((b - f) / ((n - a) * b / n)) ELSE 0 END
                     + CASE WHEN n - a - b + f > 0 THEN (n - a - b + f) * ln((n - a - b + f) / ((n - a) * (n - b) / n)) ELSE 0 END) AS score
      FROM t WHERE f > a * b / n AND w1 NOT IN (SELECT word FROM stops) AND w2 NOT IN (SELECT word FROM stops)),
r AS (SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY round(score, 6) DESC, w1, w2) AS rk FROM s)
SELECT corpus, rk::INTEGER AS rank, w1 AS first_word, w2 AS second_word, f AS frequency, score FROM r WHERE rk <= 10
