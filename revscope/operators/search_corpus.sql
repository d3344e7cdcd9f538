-- search_corpus: DuckDB statement of what the job returns, over the input tables as views.
SELECT review_id, concat_ws(' ', coalesce(category, ''), coalesce(brand, ''), coalesce(product_name, ''), coalesce(review_text, '')) AS corpus FROM tagged_reviews
