-- group_value_counts: DuckDB statement of what the job returns, over the input tables as views.
SELECT product_name, sentiment, count(*) AS count FROM tagged_reviews WHERE sentiment IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL
