-- Per fact key column: NULL keys, unresolved keys and keys held by several dimension rows.
WITH holders AS (
  SELECT 'dim_branch_key' AS key_column, dim_branch_key AS k, count(*) AS n FROM gold_dim_branch WHERE dim_branch_key IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'dim_dealer_key', dim_dealer_key, count(*) FROM gold_dim_dealer WHERE dim_dealer_key IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'dim_model_key', dim_model_key, count(*) FROM gold_dim_model WHERE dim_model_key IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'dim_date_key', dim_date_key, count(*) FROM gold_dim_date WHERE dim_date_key IS NOT NULL GROUP BY 2
),
keys AS (
  SELECT 'dim_branch_key' AS key_column, dim_branch_key AS k FROM gold_fact_sales
  UNION ALL SELECT 'dim_dealer_key', dim_dealer_key FROM gold_fact_sales
  UNION ALL SELECT 'dim_model_key', dim_model_key FROM gold_fact_sales
  UNION ALL SELECT 'dim_date_key', dim_date_key FROM gold_fact_sales
)
SELECT f.key_column,
       CAST(count(*) FILTER (WHERE f.k IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE f.k IS NOT NULL AND h.n IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE h.n >= 2) AS BIGINT) AS multi_rows
FROM keys f LEFT JOIN holders h ON f.key_column = h.key_column AND f.k = h.k
GROUP BY f.key_column
