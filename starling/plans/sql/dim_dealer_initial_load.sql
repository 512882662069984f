-- Dealer dimension built from empty over every sale dated at or below the mark.
WITH mark AS (
  SELECT max(last_load) AS m FROM watermarks
  WHERE source_name = 'carsales_raw' AND status = 'succeeded'
),
hist AS (
  SELECT * FROM carsales_raw
  WHERE Dealer_ID IS NOT NULL AND Date_ID IS NOT NULL AND Date_ID <= (SELECT m FROM mark)
),
named AS (
  SELECT Dealer_ID AS dealer_id, DealerName FROM (
    SELECT Dealer_ID, DealerName,
           row_number() OVER (PARTITION BY Dealer_ID ORDER BY Date_ID DESC, DealerName DESC NULLS LAST) AS rn
    FROM hist) s
  WHERE rn = 1
)
SELECT dealer_id, DealerName, CAST(row_number() OVER (ORDER BY dealer_id) AS BIGINT) AS dim_dealer_key
FROM named
