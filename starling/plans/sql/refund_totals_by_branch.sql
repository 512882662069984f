-- Negative-revenue rows per branch.
SELECT Branch_ID, count(*) AS refund_rows, CAST(sum(Revenue) AS BIGINT) AS refund_revenue,
       CAST(sum(Units_Sold) AS BIGINT) AS refund_units
FROM carsales_raw WHERE Revenue < 0 GROUP BY 1
