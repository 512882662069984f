-- Month-over-month revenue growth over valid sale days.
WITH m AS (
  SELECT date_trunc('month', CAST(try_strptime(substr(Date_ID, 3, 8), '%Y%m%d') AS DATE)) AS m, CAST(coalesce(sum(Revenue), 0) AS BIGINT) AS revenue
  FROM carsales_raw WHERE length(Date_ID) = 10 AND regexp_full_match(Date_ID, 'DT[0-9]{8}') AND try_strptime(substr(Date_ID, 3, 8), '%Y%m%d') IS NOT NULL GROUP BY 1
)
SELECT strftime(a.m, '%Y-%m') AS sale_month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE (a.revenue - b.revenue)::DOUBLE / b.revenue::DOUBLE END AS growth
FROM m a LEFT JOIN m b ON b.m = a.m - INTERVAL 1 MONTH
