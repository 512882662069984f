-- Revenue and rows per real sale day, counting only rows that landed before day + 3 days, 00:00 UTC.
WITH dated AS (
  SELECT Revenue, landed_at, CAST(try_strptime(substr(Date_ID, 3, 8), '%Y%m%d') AS DATE) AS sale_date
  FROM carsales_raw
  WHERE length(Date_ID) = 10 AND regexp_full_match(Date_ID, 'DT[0-9]{8}')
    AND try_strptime(substr(Date_ID, 3, 8), '%Y%m%d') IS NOT NULL
)
SELECT sale_date, CAST(coalesce(sum(Revenue), 0) AS BIGINT) AS revenue, CAST(count(*) AS BIGINT) AS sale_rows
FROM dated
WHERE landed_at < CAST(sale_date + INTERVAL 3 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
GROUP BY sale_date
