-- sentiment_counts_dense: DuckDB statement of what the job returns, over the input tables as views.
SELECT l.sentiment, count(t.sentiment) AS count
FROM (VALUES (0, 'POSITIVE'), (1, 'NEGATIVE'), (2, 'NEUTRAL')) AS l(i, sentiment)
LEFT JOIN tagged_reviews t ON t.sentiment = l.sentiment GROUP BY l.i, l.sentiment ORDER BY l.i
