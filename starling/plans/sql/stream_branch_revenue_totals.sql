-- Revenue, rows and latest arrival per branch over the whole feed; NULL is a branch of its own.
SELECT Branch_ID, CAST(coalesce(sum(Revenue), 0) AS BIGINT) AS revenue, CAST(count(*) AS BIGINT) AS sale_rows,
       max(landed_at) AS last_landed
FROM carsales_raw
GROUP BY Branch_ID
