-- category_scope_kpis: DuckDB statement of what the job returns, over the input tables as views.
SELECT category, count(*) AS reviews, count(DISTINCT product_name) AS products, avg(star_rating) AS avg_rating,
       avg(price) AS avg_price, 100.0 * count(*) FILTER (WHERE sentiment = 'POSITIVE') / count(*) AS positive_pct,
       100.0 * count(*) FILTER (WHERE sentiment = 'NEGATIVE') / count(*) AS negative_pct
FROM tagged_reviews WHERE category IS NOT NULL GROUP BY category
