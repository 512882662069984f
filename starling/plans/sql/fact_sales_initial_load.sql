-- Sales fact built from empty, through dimensions built from empty, over sales up to the mark.
WITH mark AS (
  SELECT max(last_load) AS m FROM watermarks
  WHERE source_name = 'carsales_raw' AND status = 'succeeded'
),
hist AS (
  SELECT * FROM carsales_raw
  WHERE Date_ID IS NOT NULL AND Date_ID <= (SELECT m FROM mark)
),
dim_branch AS (
  SELECT Branch_ID AS branch_id, row_number() OVER (ORDER BY Branch_ID) AS dim_branch_key
  FROM (SELECT DISTINCT Branch_ID FROM hist WHERE Branch_ID IS NOT NULL) s
),
dim_dealer AS (
  SELECT Dealer_ID AS dealer_id, row_number() OVER (ORDER BY Dealer_ID) AS dim_dealer_key
  FROM (SELECT DISTINCT Dealer_ID FROM hist WHERE Dealer_ID IS NOT NULL) s
),
dim_model AS (
  SELECT Model_ID AS model_id, row_number() OVER (ORDER BY Model_ID) AS dim_model_key
  FROM (SELECT DISTINCT Model_ID FROM hist WHERE Model_ID IS NOT NULL) s
),
dim_date AS (
  SELECT Date_ID AS date_id, row_number() OVER (ORDER BY Date_ID) AS dim_date_key
  FROM (SELECT DISTINCT Date_ID FROM hist) s
),
resolved AS (
  SELECT h.Revenue, h.Units_Sold,
         CASE WHEN h.Units_Sold = 0 THEN NULL ELSE h.Revenue::DOUBLE / h.Units_Sold::DOUBLE END AS RevPerUnit,
         dd.dim_dealer_key, dm.dim_model_key, dt.dim_date_key, db.dim_branch_key
  FROM hist h
  LEFT JOIN dim_branch db ON h.Branch_ID = db.branch_id
  LEFT JOIN dim_dealer dd ON h.Dealer_ID = dd.dealer_id
  LEFT JOIN dim_model dm ON h.Model_ID = dm.model_id
  LEFT JOIN dim_date dt ON h.Date_ID = dt.date_id
)
SELECT Revenue, Units_Sold, RevPerUnit,
       CAST(dim_dealer_key AS BIGINT) AS dim_dealer_key, CAST(dim_model_key AS BIGINT) AS dim_model_key,
       CAST(dim_date_key AS BIGINT) AS dim_date_key, CAST(dim_branch_key AS BIGINT) AS dim_branch_key
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY dim_dealer_key, dim_model_key, dim_date_key, dim_branch_key
    ORDER BY Revenue DESC NULLS LAST, Units_Sold DESC NULLS LAST) AS rn
  FROM resolved) s
WHERE rn = 1
