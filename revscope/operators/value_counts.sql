-- value_counts: DuckDB statement of what the job returns, over the input tables as views.
SELECT brand, count(*) AS count FROM tagged_reviews WHERE brand IS NOT NULL GROUP BY brand ORDER BY count DESC, brand
