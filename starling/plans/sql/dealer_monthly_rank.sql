-- Dealers ranked densely by revenue within each month.
SELECT sale_month, Dealer_ID, revenue,
       CAST(dense_rank() OVER (PARTITION BY sale_month ORDER BY revenue DESC) AS INTEGER) AS dense_rank
FROM (SELECT substr(Date_ID, 1, 8) AS sale_month, Dealer_ID, CAST(coalesce(sum(Revenue), 0) AS BIGINT) AS revenue
      FROM carsales_raw WHERE Dealer_ID IS NOT NULL AND length(Date_ID) >= 8 GROUP BY 1, 2) t
