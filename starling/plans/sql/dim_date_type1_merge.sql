-- Date dimension with the increment's new sale days appended.
WITH mark AS (
  SELECT max(last_load) AS m FROM watermarks
  WHERE source_name = 'carsales_raw' AND status = 'succeeded'
),
batch AS (
  SELECT DISTINCT Date_ID AS date_id FROM carsales_raw
  WHERE Date_ID IS NOT NULL AND (Date_ID > (SELECT m FROM mark) OR (SELECT m FROM mark) IS NULL)
),
top AS (SELECT coalesce(max(dim_date_key), 0) AS k FROM gold_dim_date)
SELECT date_id, dim_date_key FROM gold_dim_date
UNION ALL
SELECT b.date_id, CAST((SELECT k FROM top) + row_number() OVER (ORDER BY b.date_id) AS BIGINT)
FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM gold_dim_date t WHERE t.date_id = b.date_id)
