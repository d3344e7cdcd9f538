-- review_kpis: DuckDB statement of what the job returns, over the input tables as views.
SELECT count(*) AS reviews, count(DISTINCT product_name) AS products, avg(star_rating) AS avg_rating,
       avg(price) AS avg_price, 100.0 * count(*) FILTER (WHERE sentiment = 'POSITIVE') / nullif(count(*), 0) AS positive_pct,
       100.0 * count(*) FILTER (WHERE sentiment = 'NEGATIVE') / nullif(count(*), 0) AS negative_pct
FROM tagged_reviews
