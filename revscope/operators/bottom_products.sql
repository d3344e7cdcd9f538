-- bottom_products: DuckDB statement of what the job returns, over the input tables as views.
SELECT rank, product_name, avg_rating, positive_pct, review_count FROM (WITH s AS (
  SELECT product_name,
    arg_max_null(category, (review_date IS NULL, coalesce(review_date, TIMESTAMP '1900-01-01'), review_id)) AS category,
    arg_max_null(brand, (review_date IS NULL, coalesce(review_date, TIMESTAMP '1900-01-01'), review_id)) AS brand, arg_max_null(price, (review_date IS NULL, coalesce(review_date, TIMESTAMP '1900-01-01'), review_id)) AS lp,
    (CASE WHEN CAST(count(star_rating) * 1000000 AS HUGEINT) > 0 THEN sign(CAST(CAST(sum(CAST(star_rating AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS DOUBLE)) * CAST(((abs(CAST(CAST(sum(CAST(star_rating AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS HUGEINT)) * 100) // CAST(count(star_rating) * 1000000 AS HUGEINT)) + CASE WHEN 2*((abs(CAST(CAST(sum(CAST(star_rating AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS HUGEINT)) * 100) % CAST(count(star_rating) * 1000000 AS HUGEINT)) > CAST(count(star_rating) * 1000000 AS HUGEINT) THEN 1 WHEN 2*((abs(CAST(CAST(sum(CAST(star_rating AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS HUGEINT)) * 100) % CAST(count(star_rating) * 1000000 AS HUGEINT)) < CAST(count(star_rating) * 1000000 AS HUGEINT) THEN 0 ELSE ((abs(CAST(CAST(sum(CAST(star_rating AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS HUGEINT)) * 100) // CAST(count(star_rating) * 1000000 AS HUGEINT)) % 2 END AS DOUBLE) / 100.0 END) AS avg_rating,
    count(review_text) AS review_count,
    (CASE WHEN CAST(count(*) AS HUGEINT) > 0 THEN sign(CAST(count(*) FILTER (WHERE sentiment = 'POSITIVE') * 100 AS DOUBLE)) * CAST(((abs(CAST(count(*) FILTER (WHERE sentiment = 'POSITIVE') * 100 AS HUGEINT)) * 100) // CAST(count(*) AS HUGEINT)) + CASE WHEN 2*((abs(CAST(count(*) FILTER (WHERE sentiment = 'POSITIVE') * 100 AS HUGEINT)) * 100) % CAST(count(*) AS HUGEINT)) > CAST(count(*) AS HUGEINT) THEN 1 WHEN 2*((abs(CAST(count(*) FILTER (WHERE sentiment = 'POSITIVE') * 100 AS HUGEINT)) * 100) % CAST(count(*) AS HUGEINT)) < CAST(count(*) AS HUGEINT) THEN 0 ELSE ((abs(CAST(count(*) FILTER (WHERE sentiment = 'POSITIVE') * 100 AS HUGEINT)) * 100) // CAST(count(*) AS HUGEINT)) % 2 END AS DOUBLE) / 100.0 END) AS positive_pct,
    (CASE WHEN CAST(count(*) AS HUGEINT) > 0 THEN sign(CAST(count(*) FILTER (WHERE sentiment = 'NEGATIVE') * 100 AS DOUBLE)) * CAST(((abs(CAST(count(*) FILTER (WHERE sentiment = 'NEGATIVE') * 100 AS HUGEINT)) * 100) // CAST(count(*) AS HUGEINT)) + CASE WHEN 2*((abs(CAST(count(*) FILTER (WHERE sentiment = 'NEGATIVE') * 100 AS HUGEINT)) * 100) % CAST(count(*) AS HUGEINT)) > CAST(count(*) AS HUGEINT) THEN 1 WHEN 2*((abs(CAST(count(*) FILTER (WHERE sentiment = 'NEGATIVE') * 100 AS HUGEINT)) * 100) % CAST(count(*) AS HUGEINT)) < CAST(count(*) AS HUGEINT) THEN 0 ELSE ((abs(CAST(count(*) FILTER (WHERE sentiment = 'NEGATIVE') * 100 AS HUGEINT)) * 100) // CAST(count(*) AS HUGEINT)) % 2 END AS DOUBLE) / 100.0 END) AS negative_pct
  FROM (SELECT review_id, product_name, category, product_type, brand, review_text, star_rating, price, (CASE WHEN regexp_full_match(trim(review_date, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(review_date, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '%Y-%m-%d') WHEN regexp_full_match(trim(review_date, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') AND CAST(substr(trim(review_date, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), 18, 2) AS INTEGER) < 60 THEN try_strptime(substr(trim(review_date, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), 1, 10) || ' ' || substr(trim(review_date, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), 12, 8), '%Y-%m-%d %H:%M:%S') END) AS review_date, sentiment, sentiment_score FROM tagged_reviews) GROUP BY product_name)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, product_name) AS INTEGER) AS rank,
  product_name, category, brand, CAST(round_even(CAST(lp AS DECIMAL(38,8)), 2) AS DOUBLE) AS latest_price, avg_rating, review_count, positive_pct, negative_pct
FROM s) ORDER BY rank DESC LIMIT 5
