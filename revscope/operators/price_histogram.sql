-- price_histogram: DuckDB statement of what the job returns, over the input tables as views.
WITH v AS (SELECT CAST(price AS DECIMAL(38,8)) AS p FROM tagged_reviews WHERE price IS NOT NULL),
b AS (SELECT min(p) AS lo, max(p) AS hi, count(*) AS n FROM v),
bins AS (SELECT CAST(CASE WHEN hi = lo THEN 0 ELSE least(greatest(floor((p - lo) * 20 / (hi - lo)), 0), 19) END AS INTEGER) AS bin
         FROM v, b),
grid AS (SELECT CAST(i AS INTEGER) AS bin FROM b, range(0, CASE WHEN b.hi = b.lo THEN 1 ELSE 20 END) t(i) WHERE b.n > 0)
SELECT g.bin, CAST(b.lo + g.bin * (b.hi - b.lo) / 20 AS DOUBLE) AS lower, CAST(b.lo + (g.bin + 1) * (b.hi - b.lo) / 20 AS DOUBLE) AS upper,
       (SELECT count(*) FROM bins WHERE bins.bin = g.bin) AS count
FROM grid g, b ORDER BY g.bin
