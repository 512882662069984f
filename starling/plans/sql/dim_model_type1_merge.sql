-- Model dimension after merging the increment's models; category derived from the id.
WITH mark AS (
  SELECT max(last_load) AS m FROM watermarks
  WHERE source_name = 'carsales_raw' AND status = 'succeeded'
),
batch AS (
  SELECT DISTINCT Model_ID AS model_id,
         CASE WHEN strpos(Model_ID, '-') > 0 THEN substr(Model_ID, 1, strpos(Model_ID, '-') - 1)
              ELSE Model_ID END AS model_category
  FROM carsales_raw
  WHERE Model_ID IS NOT NULL AND Date_ID IS NOT NULL
    AND (Date_ID > (SELECT m FROM mark) OR (SELECT m FROM mark) IS NULL)
),
top AS (SELECT coalesce(max(dim_model_key), 0) AS k FROM gold_dim_model)
SELECT t.model_id,
       CASE WHEN b.model_id IS NOT NULL THEN b.model_category ELSE t.model_category END AS model_category,
       t.dim_model_key
FROM gold_dim_model t LEFT JOIN batch b ON t.model_id = b.model_id
UNION ALL
SELECT b.model_id, b.model_category,
       CAST((SELECT k FROM top) + row_number() OVER (ORDER BY b.model_id) AS BIGINT)
FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM gold_dim_model t WHERE t.model_id = b.model_id)
