-- search_documents: DuckDB statement of what the job returns, over the input tables as views.
WITH doc_list AS (SELECT doc_id AS id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS toks FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)),
doc_tok AS (SELECT id, unnest(toks) AS tok, unnest(range(1, len(toks) + 1)) AS pos FROM doc_list),
doc_kept AS (SELECT * FROM doc_tok WHERE tok NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)),
doc_seq AS (SELECT id, tok, lead(tok) OVER (PARTITION BY id ORDER BY pos) AS nxt FROM doc_kept),
doc_terms AS (SELECT id, tok AS term FROM doc_seq UNION ALL SELECT id, tok || ' ' || nxt FROM doc_seq WHERE nxt IS NOT NULL),
doc_tf AS (SELECT id, term, count(*) AS tf FROM doc_terms GROUP BY ALL),
vocab AS (
  SELECT term, sum(tf) AS total, count(*) AS doc_freq,
         ln((1.0 + (SELECT count(*) FROM documents)) / (1.0 + count(*))) + 1.0 AS idf
  FROM doc_tf GROUP BY term ORDER BY total DESC, term LIMIT 10000),
idx AS (
  SELECT d.id, d.term, d.tf, v.idf, (1.0 + ln(d.tf)) * v.idf AS raw FROM doc_tf d JOIN vocab v USING (term)),
postings AS (SELECT id, term, tf, idf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight FROM idx),
q_list AS (SELECT item_id AS id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS toks FROM (SELECT * FROM benchmark WHERE text IS NOT NULL AND trim(text, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '')),
q_tok AS (SELECT id, unnest(toks) AS tok, unnest(range(1, len(toks) + 1)) AS pos FROM q_list),
q_kept AS (SELECT * FROM q_tok WHERE tok NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)),
q_seq AS (SELECT id, tok, lead(tok) OVER (PARTITION BY id ORDER BY pos) AS nxt FROM q_kept),
q_terms AS (SELECT id, tok AS term FROM q_seq UNION ALL SELECT id, tok || ' ' || nxt FROM q_seq WHERE nxt IS NOT NULL),
q_tf AS (SELECT id, term, count(*) AS tf FROM q_terms GROUP BY ALL),
qidx AS (SELECT q.id, q.term, (1.0 + ln(q.tf)) * v.idf AS raw FROM q_tf q JOIN vocab v USING (term)),
qv AS (SELECT id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS qw FROM qidx),
scores AS (SELECT qv.id AS query_id, p.id AS review_id, sum(qv.qw * p.weight) AS score
           FROM qv JOIN postings p USING (term) GROUP BY ALL HAVING sum(qv.qw * p.weight) > 0),
ranked AS (
  SELECT s.query_id, s.review_id, CAST(round_even(CAST(s.score AS DECIMAL(38,18)), 3) AS DOUBLE) AS relevance
  FROM scores s),
pos AS (SELECT * FROM ranked WHERE relevance > 0),
hits AS (
  SELECT p.query_id, CAST(row_number() OVER (PARTITION BY p.query_id ORDER BY relevance DESC, review_id) AS INTEGER) AS rank,
         p.review_id, p.relevance
  FROM pos p QUALIFY rank <= (SELECT 5 FROM (SELECT * FROM benchmark WHERE text IS NOT NULL AND trim(text, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '') qq WHERE qq.item_id = p.query_id)),
lowest AS (SELECT doc_id AS review_id, CAST(row_number() OVER (ORDER BY doc_id) AS INTEGER) AS rank FROM documents),
fallback AS (
  SELECT q.item_id AS query_id, l.rank, l.review_id, 0.0::DOUBLE AS relevance
  FROM (SELECT * FROM benchmark WHERE text IS NOT NULL AND trim(text, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '') q JOIN lowest l ON l.rank <= 5
  WHERE q.item_id NOT IN (SELECT query_id FROM hits)),
result AS (SELECT * FROM hits UNION ALL SELECT * FROM fallback)
SELECT query_id AS item_id, rank, review_id AS doc_id, relevance FROM result
