-- Per month, rows landed after the last load but dated at or below the mark.
WITH ok AS (
  SELECT max(last_load) AS m, max(updated_at) AS t FROM watermarks
  WHERE source_name = 'carsales_raw' AND status = 'succeeded'
)
SELECT substr(Date_ID, 1, 8) AS sale_month, count(*) AS late_rows, CAST(sum(Revenue) AS BIGINT) AS late_revenue
FROM carsales_raw
WHERE landed_at > (SELECT t FROM ok) AND Date_ID IS NOT NULL AND Date_ID <= (SELECT m FROM ok)
GROUP BY 1
