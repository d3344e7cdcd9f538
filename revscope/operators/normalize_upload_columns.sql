-- normalize_upload_columns: DuckDB statement of what the job returns, over the input tables as views.
SELECT * FROM uploads
