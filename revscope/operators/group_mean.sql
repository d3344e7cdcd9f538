-- group_mean: DuckDB statement of what the job returns, over the input tables as views.
SELECT product_name, avg(price) AS mean_price FROM tagged_reviews GROUP BY product_name
