-- retag_store: DuckDB statement of what the job returns, over the input tables as views.
SELECT review_id, product_name, category, product_type, brand, review_text, star_rating, price, review_date, CASE WHEN (len(list_intersect(list_distinct(list_transform(regexp_extract_all(coalesce(review_text, ''), '[A-Za-z'']+'), lambda x: lower(x))), ['amazing','best','comfortable','easy','excellent','fast','good','great','impressive','love','loved','perfect','premium','quick','recommend','reliable','smooth','solid','value','worth'])) - len(list_intersect(list_distinct(list_transform(regexp_extract_all(coalesce(review_text, ''), '[A-Za-z'']+'), lambda x: lower(x))), ['bad','broken','bug','bugs','cheap','damaged','defect','defective','disappointing','drains','issue','issues','lag','lags','poor','problem','problems','slow','waste','worse']))) > 0 THEN 'POSITIVE' WHEN (len(list_intersect(list_distinct(list_transform(regexp_extract_all(coalesce(review_text, ''), '[A-Za-z'']+'), lambda x: lower(x))), ['amazing','best','comfortable','easy','excellent','fast','good','great','impressive','love','loved','perfect','premium','quick','recommend','reliable','smooth','solid','value','worth'])) - len(list_intersect(list_distinct(list_transform(regexp_extract_all(coalesce(review_text, ''), '[A-Za-z'']+'), lambda x: lower(x))), ['bad','broken','bug','bugs','cheap','damaged','defect','defective','disappointing','drains','issue','issues','lag','lags','poor','problem','problems','slow','waste','worse']))) < 0 THEN 'NEGATIVE' WHEN star_rating >= 4 THEN 'POSITIVE' WHEN star_rating <= 2 THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS sentiment,
       CASE WHEN (len(list_intersect(list_distinct(list_transform(regexp_extract_all(coalesce(review_text, ''), '[A-Za-z'']+'), lambda x: lower(x))), ['amazing','best','comfortable','easy','excellent','fast','good','great','impressive','love','loved','perfect','premium','quick','recommend','reliable','smooth','solid','value','worth'])) - len(list_intersect(list_distinct(list_transform(regexp_extract_all(coalesce(review_text, ''), '[A-Za-z'']+'), lambda x: lower(x))), ['bad','broken','bug','bugs','cheap','damaged','defect','defective','disappointing','drains','issue','issues','lag','lags','poor','problem','problems','slow','waste','worse']))) <> 0 THEN least(0.95::DOUBLE, 0.6::DOUBLE + 0.1::DOUBLE * abs((len(list_intersect(list_distinct(list_transform(regexp_extract_all(coalesce(review_text, ''), '[A-Za-z'']+'), lambda x: lower(x))), ['amazing','best','comfortable','easy','excellent','fast','good','great','impressive','love','loved','perfect','premium','quick','recommend','reliable','smooth','solid','value','worth'])) - len(list_intersect(list_distinct(list_transform(regexp_extract_all(coalesce(review_text, ''), '[A-Za-z'']+'), lambda x: lower(x))), ['bad','broken','bug','bugs','cheap','damaged','defect','defective','disappointing','drains','issue','issues','lag','lags','poor','problem','problems','slow','waste','worse']))))) WHEN star_rating >= 4 THEN 0.6::DOUBLE WHEN star_rating <= 2 THEN 0.6::DOUBLE ELSE 0.5::DOUBLE END AS sentiment_score FROM tagged_reviews
