-- Raw rows dated above the stored high-water mark.
WITH mark AS (
  SELECT max(last_load) AS m FROM watermarks
  WHERE source_name = 'carsales_raw' AND status = 'succeeded'
)
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, BranchName, DealerName, landed_at
FROM carsales_raw
WHERE Date_ID IS NOT NULL AND (Date_ID > (SELECT m FROM mark) OR (SELECT m FROM mark) IS NULL)
