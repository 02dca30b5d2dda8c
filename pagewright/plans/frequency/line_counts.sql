SELECT corpus, count(*)::BIGINT AS lines FROM text_lines GROUP BY corpus
