-- Raw rows landed after the last successful load.
WITH t AS (
  SELECT max(updated_at) AS t FROM watermarks
  WHERE source_name = 'carsales_raw' AND status = 'succeeded'
)
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, BranchName, DealerName, landed_at
FROM carsales_raw
WHERE landed_at > (SELECT t FROM t) OR (SELECT t FROM t) IS NULL
