-- Revenue per valid sale day and its running total.
SELECT sale_date, day_revenue,
       CAST(sum(day_revenue) OVER (ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_revenue
FROM (SELECT CAST(try_strptime(substr(Date_ID, 3, 8), '%Y%m%d') AS DATE) AS sale_date, CAST(coalesce(sum(Revenue), 0) AS BIGINT) AS day_revenue
      FROM carsales_raw WHERE length(Date_ID) = 10 AND regexp_full_match(Date_ID, 'DT[0-9]{8}') AND try_strptime(substr(Date_ID, 3, 8), '%Y%m%d') IS NOT NULL GROUP BY 1) d
