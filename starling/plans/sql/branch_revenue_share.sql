-- Each branch's revenue and share of the total.
WITH b AS (SELECT Branch_ID, CAST(coalesce(sum(Revenue), 0) AS BIGINT) AS revenue FROM carsales_raw GROUP BY 1)
SELECT Branch_ID, revenue,
       CASE WHEN (SELECT sum(revenue) FROM b) = 0 THEN NULL
            ELSE revenue::DOUBLE / (SELECT sum(revenue) FROM b)::DOUBLE END AS share
FROM b
