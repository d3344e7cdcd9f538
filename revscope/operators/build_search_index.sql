-- build_search_index: DuckDB statement of what the job returns, over the input tables as views.
WITH doc_list AS (SELECT review_id AS id, regexp_extract_all(lower(corpus), '[\p{L}\p{N}_]{2,}') AS toks FROM (SELECT review_id, concat_ws(' ', coalesce(category, ''), coalesce(brand, ''), coalesce(product_name, ''), coalesce(review_text, '')) AS corpus FROM tagged_reviews)),
doc_tok AS (SELECT id, unnest(toks) AS tok, unnest(range(1, len(toks) + 1)) AS pos FROM doc_list),
doc_kept AS (SELECT * FROM doc_tok WHERE tok NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)),
doc_seq AS (SELECT id, tok, lead(tok) OVER (PARTITION BY id ORDER BY pos) AS nxt FROM doc_kept),
doc_terms AS (SELECT id, tok AS term FROM doc_seq UNION ALL SELECT id, tok || ' ' || nxt FROM doc_seq WHERE nxt IS NOT NULL),
doc_tf AS (SELECT id, term, count(*) AS tf FROM doc_terms GROUP BY ALL),
vocab AS (
  SELECT term, sum(tf) AS total, count(*) AS doc_freq,
         ln((1.0 + (SELECT count(*) FROM tagged_reviews)) / (1.0 + count(*))) + 1.0 AS idf
  FROM doc_tf GROUP BY term ORDER BY total DESC, term LIMIT 10000),
idx AS (
  SELECT d.id, d.term, d.tf, v.idf, (1.0 + ln(d.tf)) * v.idf AS raw FROM doc_tf d JOIN vocab v USING (term)),
postings AS (SELECT id, term, tf, idf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight FROM idx)
SELECT id AS review_id, term, tf, idf, weight FROM postings
