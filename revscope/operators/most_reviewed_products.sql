-- most_reviewed_products: DuckDB statement of what the job returns, over the input tables as views.
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, product_name) AS INTEGER) AS rank, product_name, review_count
FROM (SELECT product_name, count(review_text) AS review_count FROM tagged_reviews GROUP BY product_name)
ORDER BY rank LIMIT 5
