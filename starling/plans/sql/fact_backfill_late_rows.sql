-- Sales fact after merging the rows that landed after the last load but are dated at or below its mark.
WITH runs AS (
  SELECT max(last_load) AS m, max(updated_at) AS t FROM watermarks
  WHERE source_name = 'carsales_raw' AND status = 'succeeded'
),
inc AS (
  SELECT * FROM carsales_raw
  WHERE landed_at > (SELECT t FROM runs) AND Date_ID IS NOT NULL AND Date_ID <= (SELECT m FROM runs)
),
b_batch AS (
  SELECT branch_id, BranchName FROM (
    SELECT Branch_ID AS branch_id, BranchName,
           row_number() OVER (PARTITION BY Branch_ID ORDER BY Date_ID DESC, BranchName DESC NULLS LAST) AS rn
    FROM inc WHERE Branch_ID IS NOT NULL) s WHERE rn = 1
),
dim_branch AS (
  SELECT t.branch_id, t.dim_branch_key FROM gold_dim_branch t
  UNION ALL
  SELECT b.branch_id,
         (SELECT coalesce(max(dim_branch_key), 0) FROM gold_dim_branch) + row_number() OVER (ORDER BY b.branch_id)
  FROM b_batch b WHERE NOT EXISTS (SELECT 1 FROM gold_dim_branch t WHERE t.branch_id = b.branch_id)
),
d_batch AS (SELECT DISTINCT Dealer_ID AS dealer_id FROM inc WHERE Dealer_ID IS NOT NULL),
dim_dealer AS (
  SELECT t.dealer_id, t.dim_dealer_key FROM gold_dim_dealer t
  UNION ALL
  SELECT b.dealer_id,
         (SELECT coalesce(max(dim_dealer_key), 0) FROM gold_dim_dealer) + row_number() OVER (ORDER BY b.dealer_id)
  FROM d_batch b WHERE NOT EXISTS (SELECT 1 FROM gold_dim_dealer t WHERE t.dealer_id = b.dealer_id)
),
m_batch AS (SELECT DISTINCT Model_ID AS model_id FROM inc WHERE Model_ID IS NOT NULL),
dim_model AS (
  SELECT t.model_id, t.dim_model_key FROM gold_dim_model t
  UNION ALL
  SELECT b.model_id,
         (SELECT coalesce(max(dim_model_key), 0) FROM gold_dim_model) + row_number() OVER (ORDER BY b.model_id)
  FROM m_batch b WHERE NOT EXISTS (SELECT 1 FROM gold_dim_model t WHERE t.model_id = b.model_id)
),
dt_batch AS (SELECT DISTINCT Date_ID AS date_id FROM inc),
dim_date AS (
  SELECT t.date_id, t.dim_date_key FROM gold_dim_date t
  UNION ALL
  SELECT b.date_id,
         (SELECT coalesce(max(dim_date_key), 0) FROM gold_dim_date) + row_number() OVER (ORDER BY b.date_id)
  FROM dt_batch b WHERE NOT EXISTS (SELECT 1 FROM gold_dim_date t WHERE t.date_id = b.date_id)
),
resolved AS (
  SELECT i.Revenue, i.Units_Sold,
         CASE WHEN i.Units_Sold = 0 THEN NULL ELSE i.Revenue::DOUBLE / i.Units_Sold::DOUBLE END AS RevPerUnit,
         dd.dim_dealer_key, dm.dim_model_key, dt.dim_date_key, db.dim_branch_key
  FROM inc i
  LEFT JOIN dim_branch db ON i.Branch_ID = db.branch_id
  LEFT JOIN dim_dealer dd ON i.Dealer_ID = dd.dealer_id
  LEFT JOIN dim_model dm ON i.Model_ID = dm.model_id
  LEFT JOIN dim_date dt ON i.Date_ID = dt.date_id
),
src AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY dim_dealer_key, dim_model_key, dim_date_key, dim_branch_key
      ORDER BY Revenue DESC NULLS LAST, Units_Sold DESC NULLS LAST, RevPerUnit DESC NULLS LAST) AS rn
    FROM resolved) s
  WHERE rn = 1
)
SELECT CASE WHEN s.hit THEN s.Revenue ELSE t.Revenue END AS Revenue,
       CASE WHEN s.hit THEN s.Units_Sold ELSE t.Units_Sold END AS Units_Sold,
       CASE WHEN s.hit THEN s.RevPerUnit ELSE t.RevPerUnit END AS RevPerUnit,
       CAST(CASE WHEN s.hit THEN s.dim_dealer_key ELSE t.dim_dealer_key END AS BIGINT) AS dim_dealer_key,
       CAST(CASE WHEN s.hit THEN s.dim_model_key ELSE t.dim_model_key END AS BIGINT) AS dim_model_key,
       CAST(CASE WHEN s.hit THEN s.dim_date_key ELSE t.dim_date_key END AS BIGINT) AS dim_date_key,
       CAST(CASE WHEN s.hit THEN s.dim_branch_key ELSE t.dim_branch_key END AS BIGINT) AS dim_branch_key
FROM gold_fact_sales t
FULL OUTER JOIN (SELECT *, true AS hit FROM src) s
  ON  t.dim_dealer_key IS NOT DISTINCT FROM s.dim_dealer_key
  AND t.dim_model_key IS NOT DISTINCT FROM s.dim_model_key
  AND t.dim_date_key IS NOT DISTINCT FROM s.dim_date_key
  AND t.dim_branch_key IS NOT DISTINCT FROM s.dim_branch_key
