-- price_movers: DuckDB statement of what the job returns, over the input tables as views.
WITH w AS (
  SELECT product_name, CAST(date_trunc('week', review_date) AS DATE) AS week, CAST(sum(CAST(price AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS s, count(*) AS n
  FROM (SELECT review_id, product_name, category, product_type, brand, review_text, star_rating, price, (CASE WHEN regexp_full_match(trim(review_date, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(review_date, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '%Y-%m-%d') WHEN regexp_full_match(trim(review_date, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') AND CAST(substr(trim(review_date, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), 18, 2) AS INTEGER) < 60 THEN try_strptime(substr(trim(review_date, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), 1, 10) || ' ' || substr(trim(review_date, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), 12, 8), '%Y-%m-%d %H:%M:%S') END) AS review_date, sentiment, sentiment_score FROM tagged_reviews) WHERE review_date IS NOT NULL AND price > 0 AND product_name IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY week DESC) AS i FROM w),
p AS (
  SELECT product_name, max(week) FILTER (WHERE i = 1) AS wa, max(s) FILTER (WHERE i = 1) AS sa, max(n) FILTER (WHERE i = 1) AS na,
         max(week) FILTER (WHERE i = 2) AS wb, max(s) FILTER (WHERE i = 2) AS sb, max(n) FILTER (WHERE i = 2) AS nb
  FROM r WHERE i <= 2 GROUP BY product_name HAVING count(*) = 2),
m AS (
  SELECT product_name, wa AS latest_week, (CASE WHEN CAST(na * 1000000 AS HUGEINT) > 0 THEN sign(CAST(sa AS DOUBLE)) * CAST(((abs(CAST(sa AS HUGEINT)) * 100) // CAST(na * 1000000 AS HUGEINT)) + CASE WHEN 2*((abs(CAST(sa AS HUGEINT)) * 100) % CAST(na * 1000000 AS HUGEINT)) > CAST(na * 1000000 AS HUGEINT) THEN 1 WHEN 2*((abs(CAST(sa AS HUGEINT)) * 100) % CAST(na * 1000000 AS HUGEINT)) < CAST(na * 1000000 AS HUGEINT) THEN 0 ELSE ((abs(CAST(sa AS HUGEINT)) * 100) // CAST(na * 1000000 AS HUGEINT)) % 2 END AS DOUBLE) / 100.0 END) AS latest_avg_price, wb AS prev_week,
         (CASE WHEN CAST(nb * 1000000 AS HUGEINT) > 0 THEN sign(CAST(sb AS DOUBLE)) * CAST(((abs(CAST(sb AS HUGEINT)) * 100) // CAST(nb * 1000000 AS HUGEINT)) + CASE WHEN 2*((abs(CAST(sb AS HUGEINT)) * 100) % CAST(nb * 1000000 AS HUGEINT)) > CAST(nb * 1000000 AS HUGEINT) THEN 1 WHEN 2*((abs(CAST(sb AS HUGEINT)) * 100) % CAST(nb * 1000000 AS HUGEINT)) < CAST(nb * 1000000 AS HUGEINT) THEN 0 ELSE ((abs(CAST(sb AS HUGEINT)) * 100) // CAST(nb * 1000000 AS HUGEINT)) % 2 END AS DOUBLE) / 100.0 END) AS prev_avg_price, (CASE WHEN CAST(na * sb AS HUGEINT) > 0 THEN sign(CAST((sa * nb - sb * na) * 100 AS DOUBLE)) * CAST(((abs(CAST((sa * nb - sb * na) * 100 AS HUGEINT)) * 10) // CAST(na * sb AS HUGEINT)) + CASE WHEN 2*((abs(CAST((sa * nb - sb * na) * 100 AS HUGEINT)) * 10) % CAST(na * sb AS HUGEINT)) > CAST(na * sb AS HUGEINT) THEN 1 WHEN 2*((abs(CAST((sa * nb - sb * na) * 100 AS HUGEINT)) * 10) % CAST(na * sb AS HUGEINT)) < CAST(na * sb AS HUGEINT) THEN 0 ELSE ((abs(CAST((sa * nb - sb * na) * 100 AS HUGEINT)) * 10) // CAST(na * sb AS HUGEINT)) % 2 END AS DOUBLE) / 10.0 END) AS change_pct
  FROM p WHERE sb <> 0)
SELECT CAST(row_number() OVER (ORDER BY abs(change_pct) DESC, product_name) AS INTEGER) AS rank, *
FROM m ORDER BY rank LIMIT 5
