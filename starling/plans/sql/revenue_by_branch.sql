-- Revenue, units and fact rows per branch id of the gold star.
WITH owners AS (
  SELECT DISTINCT dim_branch_key, branch_id FROM gold_dim_branch
  WHERE branch_id IS NOT NULL AND dim_branch_key IS NOT NULL
)
SELECT o.branch_id, CAST(sum(f.Revenue) AS BIGINT) AS total_revenue, CAST(sum(f.Units_Sold) AS BIGINT) AS total_units,
       CAST(count(*) AS BIGINT) AS fact_rows
FROM gold_fact_sales f LEFT JOIN owners o ON f.dim_branch_key = o.dim_branch_key
GROUP BY o.branch_id
