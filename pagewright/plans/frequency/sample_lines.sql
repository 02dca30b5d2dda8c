SELECT corpus, file_path, line_no, line FROM text_lines
WHERE ('0x' || substr(sha256('80' || '||' || file_path || '||' || line_no::VARCHAR), 1, 8))::UBIGINT
      < 0.0002 * 4294967296
