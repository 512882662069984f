-- Date dimension built from empty: one key per Date_ID at or below the mark.
WITH mark AS (
  SELECT max(last_load) AS m FROM watermarks
  WHERE source_name = 'carsales_raw' AND status = 'succeeded'
),
days AS (
  SELECT DISTINCT Date_ID AS date_id FROM carsales_raw
  WHERE Date_ID IS NOT NULL AND Date_ID <= (SELECT m FROM mark)
)
SELECT date_id, CAST(row_number() OVER (ORDER BY date_id) AS BIGINT) AS dim_date_key
FROM days
