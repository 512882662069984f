-- Sales fact with each key replaced by the one its member keeps: the least key nobody else held.
-- A key that no member or several members held becomes NULL.
WITH dealer_held AS (
  SELECT dim_dealer_key AS old_key, min(dealer_id) AS member FROM gold_dim_dealer
  WHERE dealer_id IS NOT NULL AND dim_dealer_key IS NOT NULL GROUP BY dim_dealer_key HAVING count(DISTINCT dealer_id) = 1
),
dealer_move AS (
  SELECT old_key, min(old_key) OVER (PARTITION BY member) AS new_key FROM dealer_held
),
model_held AS (
  SELECT dim_model_key AS old_key, min(model_id) AS member FROM gold_dim_model
  WHERE model_id IS NOT NULL AND dim_model_key IS NOT NULL GROUP BY dim_model_key HAVING count(DISTINCT model_id) = 1
),
model_move AS (
  SELECT old_key, min(old_key) OVER (PARTITION BY member) AS new_key FROM model_held
),
date_held AS (
  SELECT dim_date_key AS old_key, min(date_id) AS member FROM gold_dim_date
  WHERE date_id IS NOT NULL AND dim_date_key IS NOT NULL GROUP BY dim_date_key HAVING count(DISTINCT date_id) = 1
),
date_move AS (
  SELECT old_key, min(old_key) OVER (PARTITION BY member) AS new_key FROM date_held
),
branch_held AS (
  SELECT dim_branch_key AS old_key, min(branch_id) AS member FROM gold_dim_branch
  WHERE branch_id IS NOT NULL AND dim_branch_key IS NOT NULL GROUP BY dim_branch_key HAVING count(DISTINCT branch_id) = 1
),
branch_move AS (
  SELECT old_key, min(old_key) OVER (PARTITION BY member) AS new_key FROM branch_held
)
SELECT Revenue, Units_Sold, RevPerUnit,
       d.new_key AS dim_dealer_key, m.new_key AS dim_model_key, t.new_key AS dim_date_key, b.new_key AS dim_branch_key
FROM gold_fact_sales f
LEFT JOIN dealer_move d ON f.dim_dealer_key = d.old_key
LEFT JOIN model_move m ON f.dim_model_key = m.old_key
LEFT JOIN date_move t ON f.dim_date_key = t.old_key
LEFT JOIN branch_move b ON f.dim_branch_key = b.old_key
