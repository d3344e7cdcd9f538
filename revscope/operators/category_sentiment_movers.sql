-- category_sentiment_movers: DuckDB statement of what the job returns, over the input tables as views.
WITH w AS (
  SELECT category, product_name, CAST(date_trunc('week', review_date) AS DATE) AS week, count(*) FILTER (WHERE sentiment = 'POSITIVE') AS pos, count(*) AS n
  FROM (SELECT * FROM (SELECT review_id, product_name, category, product_type, brand, review_text, star_rating, price, (CASE WHEN regexp_full_match(trim(review_date, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(review_date, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '%Y-%m-%d') WHEN regexp_full_match(trim(review_date, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') AND CAST(substr(trim(review_date, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), 18, 2) AS INTEGER) < 60 THEN try_strptime(substr(trim(review_date, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), 1, 10) || ' ' || substr(trim(review_date, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), 12, 8), '%Y-%m-%d %H:%M:%S') END) AS review_date, sentiment, sentiment_score FROM tagged_reviews) WHERE category IS NOT NULL) WHERE review_date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category, product_name ORDER BY week DESC) AS i FROM w),
p AS (
  SELECT category, product_name, max(pos) FILTER (WHERE i = 1) AS a, max(n) FILTER (WHERE i = 1) AS b,
         max(pos) FILTER (WHERE i = 2) AS c, max(n) FILTER (WHERE i = 2) AS d, count(*) AS weeks
  FROM r WHERE i <= 2 GROUP BY ALL HAVING count(*) = 2),
m AS (
  SELECT category, product_name, (CASE WHEN CAST(b AS HUGEINT) > 0 THEN sign(CAST(a*100 AS DOUBLE)) * CAST(((abs(CAST(a*100 AS HUGEINT)) * 10) // CAST(b AS HUGEINT)) + CASE WHEN 2*((abs(CAST(a*100 AS HUGEINT)) * 10) % CAST(b AS HUGEINT)) > CAST(b AS HUGEINT) THEN 1 WHEN 2*((abs(CAST(a*100 AS HUGEINT)) * 10) % CAST(b AS HUGEINT)) < CAST(b AS HUGEINT) THEN 0 ELSE ((abs(CAST(a*100 AS HUGEINT)) * 10) // CAST(b AS HUGEINT)) % 2 END AS DOUBLE) / 10.0 END) AS latest_pos_pct, (CASE WHEN CAST(d AS HUGEINT) > 0 THEN sign(CAST(c*100 AS DOUBLE)) * CAST(((abs(CAST(c*100 AS HUGEINT)) * 10) // CAST(d AS HUGEINT)) + CASE WHEN 2*((abs(CAST(c*100 AS HUGEINT)) * 10) % CAST(d AS HUGEINT)) > CAST(d AS HUGEINT) THEN 1 WHEN 2*((abs(CAST(c*100 AS HUGEINT)) * 10) % CAST(d AS HUGEINT)) < CAST(d AS HUGEINT) THEN 0 ELSE ((abs(CAST(c*100 AS HUGEINT)) * 10) // CAST(d AS HUGEINT)) % 2 END AS DOUBLE) / 10.0 END) AS prev_pos_pct,
         (CASE WHEN CAST(b*d AS HUGEINT) > 0 THEN sign(CAST((a*d - c*b)*100 AS DOUBLE)) * CAST(((abs(CAST((a*d - c*b)*100 AS HUGEINT)) * 10) // CAST(b*d AS HUGEINT)) + CASE WHEN 2*((abs(CAST((a*d - c*b)*100 AS HUGEINT)) * 10) % CAST(b*d AS HUGEINT)) > CAST(b*d AS HUGEINT) THEN 1 WHEN 2*((abs(CAST((a*d - c*b)*100 AS HUGEINT)) * 10) % CAST(b*d AS HUGEINT)) < CAST(b*d AS HUGEINT) THEN 0 ELSE ((abs(CAST((a*d - c*b)*100 AS HUGEINT)) * 10) // CAST(b*d AS HUGEINT)) % 2 END AS DOUBLE) / 10.0 END) AS delta FROM p),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY abs(delta) DESC, product_name) AS INTEGER) AS rank FROM m)
SELECT category, rank, product_name, latest_pos_pct, prev_pos_pct, delta FROM k WHERE rank <= 5
