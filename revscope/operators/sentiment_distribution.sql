-- sentiment_distribution: DuckDB statement of what the job returns, over the input tables as views.
SELECT sentiment, count(*) AS count FROM tagged_reviews WHERE sentiment IS NOT NULL GROUP BY sentiment ORDER BY count DESC, sentiment
