-- Rows and revenue of the increment in bronze, silver and the fact source.
WITH mark AS (
  SELECT max(last_load) AS m FROM watermarks
  WHERE source_name = 'carsales_raw' AND status = 'succeeded'
),
inc AS (
  SELECT * FROM carsales_raw
  WHERE Date_ID IS NOT NULL AND (Date_ID > (SELECT m FROM mark) OR (SELECT m FROM mark) IS NULL)
),
grains AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY Branch_ID, Dealer_ID, Model_ID, Date_ID
                                 ORDER BY Revenue DESC NULLS LAST, Units_Sold DESC NULLS LAST) AS rn
    FROM inc) s WHERE rn = 1
),
layers AS (
  SELECT 'bronze' AS layer, count(*) AS row_count, sum(Revenue) AS revenue_sum FROM inc
  UNION ALL SELECT 'silver', count(*), sum(Revenue) FROM inc
  UNION ALL SELECT 'fact_source', count(*), sum(Revenue) FROM grains
)
SELECT layer, CAST(row_count AS BIGINT) AS row_count, CAST(revenue_sum AS BIGINT) AS revenue_sum,
       CAST((SELECT count(*) FROM inc) - row_count AS BIGINT) AS dropped_rows
FROM layers
