-- list_categories: DuckDB statement of what the job returns, over the input tables as views.
SELECT DISTINCT category FROM tagged_reviews WHERE category IS NOT NULL ORDER BY category
