-- Exact lower median and maximum revenue per unit for each model category.
WITH v AS (
  SELECT CASE WHEN strpos(Model_ID, '-') > 0 THEN substr(Model_ID, 1, strpos(Model_ID, '-') - 1) ELSE Model_ID END AS model_category,
         CASE WHEN Units_Sold = 0 THEN NULL ELSE Revenue::DOUBLE / Units_Sold::DOUBLE END AS rpu
  FROM carsales_raw WHERE Model_ID IS NOT NULL
),
r AS (
  SELECT model_category, rpu, row_number() OVER (PARTITION BY model_category ORDER BY rpu) AS pos,
         count(*) OVER (PARTITION BY model_category) AS n
  FROM v WHERE rpu IS NOT NULL
)
SELECT model_category, CAST(any_value(n) AS BIGINT) AS n,
       max(rpu) FILTER (WHERE pos = ceil(n / 2.0)) AS median_rpu, max(rpu) AS max_rpu
FROM r GROUP BY 1
