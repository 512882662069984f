-- The fact after a first build up to the mark and two loads behind it, with the ids of its keys.
-- Members are keyed by the load that first holds them, then by id.
WITH mark AS (
  SELECT coalesce(max(last_load), '') AS m FROM watermarks
  WHERE source_name = 'carsales_raw' AND status = 'succeeded'
),
feed AS (
  SELECT *, CASE WHEN Date_ID <= (SELECT m FROM mark) THEN 0 WHEN Date_ID <= 'DT20230630' THEN 1 ELSE 2 END AS load
  FROM carsales_raw WHERE Date_ID IS NOT NULL
),
branches AS (SELECT Branch_ID AS id, row_number() OVER (ORDER BY min(load), Branch_ID) AS k FROM feed WHERE Branch_ID IS NOT NULL GROUP BY Branch_ID),
dealers AS (SELECT Dealer_ID AS id, row_number() OVER (ORDER BY min(load), Dealer_ID) AS k FROM feed WHERE Dealer_ID IS NOT NULL GROUP BY Dealer_ID),
models AS (SELECT Model_ID AS id, row_number() OVER (ORDER BY min(load), Model_ID) AS k FROM feed WHERE Model_ID IS NOT NULL GROUP BY Model_ID),
days AS (SELECT Date_ID AS id, row_number() OVER (ORDER BY min(load), Date_ID) AS k FROM feed GROUP BY Date_ID),
best AS (
  SELECT *, row_number() OVER (PARTITION BY Branch_ID, Dealer_ID, Model_ID, Date_ID
                               ORDER BY Revenue DESC NULLS LAST, Units_Sold DESC NULLS LAST) AS rn
  FROM feed
)
SELECT Branch_ID AS branch_id, Dealer_ID AS dealer_id, Model_ID AS model_id, Date_ID AS date_id, Revenue, Units_Sold,
       CASE WHEN Units_Sold = 0 THEN NULL ELSE Revenue::DOUBLE / Units_Sold::DOUBLE END AS RevPerUnit,
       d.k AS dim_dealer_key, m.k AS dim_model_key, t.k AS dim_date_key, b.k AS dim_branch_key
FROM best
LEFT JOIN branches b ON Branch_ID = b.id LEFT JOIN dealers d ON Dealer_ID = d.id
LEFT JOIN models m ON Model_ID = m.id LEFT JOIN days t ON Date_ID = t.id
WHERE rn = 1
