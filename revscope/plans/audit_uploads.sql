-- audit_uploads: DuckDB statement of what the job returns, over the input tables as views.
WITH kept AS (
  SELECT upload_id, count(*) AS n FROM (
    SELECT upload_id, row_number() OVER (PARTITION BY upload_id, trim(product_name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), trim(review_text, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), review_date ORDER BY line_no) AS i
    FROM uploads WHERE product_name IS NOT NULL AND review_text IS NOT NULL AND trim(review_text, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '') WHERE i = 1 GROUP BY upload_id)
SELECT u.upload_id, ['brand'] AS missing_columns, count(*) AS raw_rows, coalesce(any_value(kept.n), 0) AS clean_rows
FROM uploads u LEFT JOIN kept USING (upload_id) GROUP BY u.upload_id
