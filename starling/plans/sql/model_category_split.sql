-- Every distinct model id with its category and number of rows.
SELECT Model_ID AS model_id,
       CASE WHEN strpos(Model_ID, '-') > 0 THEN substr(Model_ID, 1, strpos(Model_ID, '-') - 1)
            ELSE Model_ID END AS model_category,
       count(*) AS n_rows
FROM carsales_raw WHERE Model_ID IS NOT NULL
GROUP BY Model_ID
