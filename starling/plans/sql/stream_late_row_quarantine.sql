-- Rows the daily totals leave out: no real sale day, or landed at or after day + 3 days, 00:00 UTC.
WITH dated AS (
  SELECT *,
    CASE WHEN length(Date_ID) = 10 AND regexp_full_match(Date_ID, 'DT[0-9]{8}')
         THEN CAST(try_strptime(substr(Date_ID, 3, 8), '%Y%m%d') AS DATE) END AS sale_date
  FROM carsales_raw
)
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, BranchName, DealerName, landed_at,
       CASE WHEN sale_date IS NULL THEN 'bad_date' ELSE 'late' END AS reason
FROM dated
WHERE sale_date IS NULL OR landed_at >= CAST(sale_date + INTERVAL 3 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
