WITH t AS (
  SELECT corpus, file_path, line_no, list_filter(string_split(regexp_replace(lower(regexp_replace(line, '[^A-Za-z0-9\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' '), lambda x: x <> '') AS toks FROM text_lines
),
p AS (SELECT corpus, file_path, line_no, toks, unnest(range(len(toks))) AS i FROM t)
SELECT corpus, file_path, line_no, i::INTEGER AS position, toks[i + 1] AS word FROM p
