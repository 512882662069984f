-- Model dimension built from empty over every sale dated at or below the mark.
WITH mark AS (
  SELECT max(last_load) AS m FROM watermarks
  WHERE source_name = 'carsales_raw' AND status = 'succeeded'
),
models AS (
  SELECT DISTINCT Model_ID AS model_id FROM carsales_raw
  WHERE Model_ID IS NOT NULL AND Date_ID IS NOT NULL AND Date_ID <= (SELECT m FROM mark)
)
SELECT model_id, split_part(model_id, '-', 1) AS model_category,
       CAST(row_number() OVER (ORDER BY model_id) AS BIGINT) AS dim_model_key
FROM models
