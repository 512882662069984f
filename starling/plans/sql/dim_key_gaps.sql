-- Per gold dimension: distinct surrogate keys, their span, runs of unused keys inside it, and unused keys.
WITH keys AS (
  SELECT 'dim_branch' AS dim_name, dim_branch_key AS k FROM gold_dim_branch
  UNION ALL SELECT 'dim_dealer', dim_dealer_key FROM gold_dim_dealer
  UNION ALL SELECT 'dim_model', dim_model_key FROM gold_dim_model
  UNION ALL SELECT 'dim_date', dim_date_key FROM gold_dim_date
),
d AS (SELECT DISTINCT dim_name, k FROM keys WHERE k IS NOT NULL),
ordered AS (SELECT dim_name, k, lead(k) OVER (PARTITION BY dim_name ORDER BY k) AS next_k FROM d)
SELECT dim_name, CAST(count(*) AS BIGINT) AS distinct_keys, min(k) AS min_key, max(k) AS max_key,
       CAST(count(*) FILTER (WHERE next_k > k + 1) AS BIGINT) AS gaps,
       CAST(max(k) - min(k) + 1 - count(*) AS BIGINT) AS missing_keys
FROM ordered
GROUP BY dim_name
