-- Revenue by model, subtotalled by category, with a grand total.
SELECT CASE grouping(model_category, Model_ID) WHEN 0 THEN 'model' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       model_category, Model_ID, CAST(sum(Revenue) AS BIGINT) AS revenue, count(*) AS rows
FROM (SELECT *, CASE WHEN strpos(Model_ID, '-') > 0 THEN substr(Model_ID, 1, strpos(Model_ID, '-') - 1) ELSE Model_ID END AS model_category FROM carsales_raw) s
GROUP BY ROLLUP (model_category, Model_ID)
