-- The ten models with the most units sold.
SELECT CAST(rank AS INTEGER) AS rank, Model_ID, units, revenue FROM (
  SELECT Model_ID, units, revenue, row_number() OVER (ORDER BY units DESC, Model_ID ASC) AS rank
  FROM (SELECT Model_ID, CAST(coalesce(sum(Units_Sold), 0) AS BIGINT) AS units, CAST(sum(Revenue) AS BIGINT) AS revenue
        FROM carsales_raw WHERE Model_ID IS NOT NULL GROUP BY 1) t) r
WHERE rank <= 10
