-- describe_reviews: DuckDB statement of what the job returns, over the input tables as views.
SELECT 'product_name' AS "column", (SELECT count(product_name) FROM tagged_reviews) AS count,
  (SELECT count(DISTINCT product_name) FROM tagged_reviews) AS "unique",
  (SELECT product_name FROM tagged_reviews WHERE product_name IS NOT NULL GROUP BY product_name ORDER BY count(*) DESC, product_name LIMIT 1) AS top,
  (SELECT count(*) FROM tagged_reviews WHERE product_name IS NOT NULL GROUP BY product_name ORDER BY count(*) DESC, product_name LIMIT 1) AS freq,
  NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50,
  NULL::DOUBLE AS p75, NULL::DOUBLE AS max
UNION ALL
SELECT 'category' AS "column", (SELECT count(category) FROM tagged_reviews) AS count,
  (SELECT count(DISTINCT category) FROM tagged_reviews) AS "unique",
  (SELECT category FROM tagged_reviews WHERE category IS NOT NULL GROUP BY category ORDER BY count(*) DESC, category LIMIT 1) AS top,
  (SELECT count(*) FROM tagged_reviews WHERE category IS NOT NULL GROUP BY category ORDER BY count(*) DESC, category LIMIT 1) AS freq,
  NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50,
  NULL::DOUBLE AS p75, NULL::DOUBLE AS max
UNION ALL
SELECT 'product_type' AS "column", (SELECT count(product_type) FROM tagged_reviews) AS count,
  (SELECT count(DISTINCT product_type) FROM tagged_reviews) AS "unique",
  (SELECT product_type FROM tagged_reviews WHERE product_type IS NOT NULL GROUP BY product_type ORDER BY count(*) DESC, product_type LIMIT 1) AS top,
  (SELECT count(*) FROM tagged_reviews WHERE product_type IS NOT NULL GROUP BY product_type ORDER BY count(*) DESC, product_type LIMIT 1) AS freq,
  NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50,
  NULL::DOUBLE AS p75, NULL::DOUBLE AS max
UNION ALL
SELECT 'brand' AS "column", (SELECT count(brand) FROM tagged_reviews) AS count,
  (SELECT count(DISTINCT brand) FROM tagged_reviews) AS "unique",
  (SELECT brand FROM tagged_reviews WHERE brand IS NOT NULL GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 1) AS top,
  (SELECT count(*) FROM tagged_reviews WHERE brand IS NOT NULL GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 1) AS freq,
  NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50,
  NULL::DOUBLE AS p75, NULL::DOUBLE AS max
UNION ALL
SELECT 'review_text' AS "column", (SELECT count(review_text) FROM tagged_reviews) AS count,
  (SELECT count(DISTINCT review_text) FROM tagged_reviews) AS "unique",
  (SELECT review_text FROM tagged_reviews WHERE review_text IS NOT NULL GROUP BY review_text ORDER BY count(*) DESC, review_text LIMIT 1) AS top,
  (SELECT count(*) FROM tagged_reviews WHERE review_text IS NOT NULL GROUP BY review_text ORDER BY count(*) DESC, review_text LIMIT 1) AS freq,
  NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50,
  NULL::DOUBLE AS p75, NULL::DOUBLE AS max
UNION ALL
SELECT 'review_date' AS "column", (SELECT count(review_date) FROM tagged_reviews) AS count,
  (SELECT count(DISTINCT review_date) FROM tagged_reviews) AS "unique",
  (SELECT review_date FROM tagged_reviews WHERE review_date IS NOT NULL GROUP BY review_date ORDER BY count(*) DESC, review_date LIMIT 1) AS top,
  (SELECT count(*) FROM tagged_reviews WHERE review_date IS NOT NULL GROUP BY review_date ORDER BY count(*) DESC, review_date LIMIT 1) AS freq,
  NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50,
  NULL::DOUBLE AS p75, NULL::DOUBLE AS max
UNION ALL
SELECT 'sentiment' AS "column", (SELECT count(sentiment) FROM tagged_reviews) AS count,
  (SELECT count(DISTINCT sentiment) FROM tagged_reviews) AS "unique",
  (SELECT sentiment FROM tagged_reviews WHERE sentiment IS NOT NULL GROUP BY sentiment ORDER BY count(*) DESC, sentiment LIMIT 1) AS top,
  (SELECT count(*) FROM tagged_reviews WHERE sentiment IS NOT NULL GROUP BY sentiment ORDER BY count(*) DESC, sentiment LIMIT 1) AS freq,
  NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50,
  NULL::DOUBLE AS p75, NULL::DOUBLE AS max
UNION ALL
SELECT 'star_rating', count(star_rating), NULL::BIGINT, NULL::VARCHAR, NULL::BIGINT, avg(star_rating), stddev_samp(star_rating), min(star_rating),
  quantile_cont(star_rating, 0.25), quantile_cont(star_rating, 0.5), quantile_cont(star_rating, 0.75), max(star_rating) FROM tagged_reviews
UNION ALL
SELECT 'price', count(price), NULL::BIGINT, NULL::VARCHAR, NULL::BIGINT, avg(price), stddev_samp(price), min(price),
  quantile_cont(price, 0.25), quantile_cont(price, 0.5), quantile_cont(price, 0.75), max(price) FROM tagged_reviews
UNION ALL
SELECT 'sentiment_score', count(sentiment_score), NULL::BIGINT, NULL::VARCHAR, NULL::BIGINT, avg(sentiment_score), stddev_samp(sentiment_score), min(sentiment_score),
  quantile_cont(sentiment_score, 0.25), quantile_cont(sentiment_score, 0.5), quantile_cont(sentiment_score, 0.75), max(sentiment_score) FROM tagged_reviews
