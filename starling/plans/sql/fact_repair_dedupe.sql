-- The gold fact with each four-key grain once: greatest Revenue, then Units_Sold, then RevPerUnit.
SELECT Revenue, Units_Sold, RevPerUnit, dim_dealer_key, dim_model_key, dim_date_key, dim_branch_key
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY dim_dealer_key, dim_model_key, dim_date_key, dim_branch_key
    ORDER BY Revenue DESC NULLS LAST, Units_Sold DESC NULLS LAST, RevPerUnit DESC NULLS LAST) AS rn
  FROM gold_fact_sales) s
WHERE rn = 1
