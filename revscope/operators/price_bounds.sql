-- price_bounds: DuckDB statement of what the job returns, over the input tables as views.
SELECT CASE WHEN lo <> hi THEN CAST(round_even(CAST(lo AS DECIMAL(38,8)), 2) AS DOUBLE) ELSE lo END AS min_price,
       CASE WHEN lo <> hi THEN CAST(round_even(CAST(hi AS DECIMAL(38,8)), 2) AS DOUBLE) ELSE hi END AS max_price
FROM (SELECT min(price) AS lo, max(price) AS hi FROM tagged_reviews)
