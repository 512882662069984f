-- Revenue, units and rows per model category and sale month.
SELECT CASE WHEN strpos(Model_ID, '-') > 0 THEN substr(Model_ID, 1, strpos(Model_ID, '-') - 1) ELSE Model_ID END AS model_category, substr(Date_ID, 1, 8) AS sale_month,
       CAST(sum(Revenue) AS BIGINT) AS revenue, CAST(sum(Units_Sold) AS BIGINT) AS units, count(*) AS rows
FROM carsales_raw WHERE length(Date_ID) >= 8
GROUP BY 1, 2
