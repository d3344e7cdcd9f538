-- category_overview: DuckDB statement of what the job returns, over the input tables as views.
SELECT category, count(DISTINCT product_name) AS products, count(review_text) AS reviews,
       (CASE WHEN CAST(count(price) * 1000000 AS HUGEINT) > 0 THEN sign(CAST(CAST(sum(CAST(price AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS DOUBLE)) * CAST(((abs(CAST(CAST(sum(CAST(price AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS HUGEINT)) * 100) // CAST(count(price) * 1000000 AS HUGEINT)) + CASE WHEN 2*((abs(CAST(CAST(sum(CAST(price AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS HUGEINT)) * 100) % CAST(count(price) * 1000000 AS HUGEINT)) > CAST(count(price) * 1000000 AS HUGEINT) THEN 1 WHEN 2*((abs(CAST(CAST(sum(CAST(price AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS HUGEINT)) * 100) % CAST(count(price) * 1000000 AS HUGEINT)) < CAST(count(price) * 1000000 AS HUGEINT) THEN 0 ELSE ((abs(CAST(CAST(sum(CAST(price AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS HUGEINT)) * 100) // CAST(count(price) * 1000000 AS HUGEINT)) % 2 END AS DOUBLE) / 100.0 END) AS avg_price, (CASE WHEN CAST(count(star_rating) * 1000000 AS HUGEINT) > 0 THEN sign(CAST(CAST(sum(CAST(star_rating AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS DOUBLE)) * CAST(((abs(CAST(CAST(sum(CAST(star_rating AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS HUGEINT)) * 100) // CAST(count(star_rating) * 1000000 AS HUGEINT)) + CASE WHEN 2*((abs(CAST(CAST(sum(CAST(star_rating AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS HUGEINT)) * 100) % CAST(count(star_rating) * 1000000 AS HUGEINT)) > CAST(count(star_rating) * 1000000 AS HUGEINT) THEN 1 WHEN 2*((abs(CAST(CAST(sum(CAST(star_rating AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS HUGEINT)) * 100) % CAST(count(star_rating) * 1000000 AS HUGEINT)) < CAST(count(star_rating) * 1000000 AS HUGEINT) THEN 0 ELSE ((abs(CAST(CAST(sum(CAST(star_rating AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS HUGEINT)) * 100) // CAST(count(star_rating) * 1000000 AS HUGEINT)) % 2 END AS DOUBLE) / 100.0 END) AS avg_rating
FROM tagged_reviews WHERE category IS NOT NULL GROUP BY category ORDER BY reviews DESC, category
