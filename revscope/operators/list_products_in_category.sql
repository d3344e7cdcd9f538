-- list_products_in_category: DuckDB statement of what the job returns, over the input tables as views.
SELECT DISTINCT product_name FROM tagged_reviews WHERE category = 'Audio' ORDER BY product_name
