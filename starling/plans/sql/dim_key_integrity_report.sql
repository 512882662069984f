-- Per gold dimension: NULL ids, repeated ids, repeated surrogate keys and the greatest key.
WITH d AS (
  SELECT 'dim_branch' AS dim_name, branch_id AS bk, dim_branch_key AS sk FROM gold_dim_branch
  UNION ALL SELECT 'dim_dealer', dealer_id, dim_dealer_key FROM gold_dim_dealer
  UNION ALL SELECT 'dim_model', model_id, dim_model_key FROM gold_dim_model
  UNION ALL SELECT 'dim_date', date_id, dim_date_key FROM gold_dim_date
),
rb AS (SELECT dim_name, count(*) AS n FROM (SELECT dim_name, bk FROM d WHERE bk IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2) GROUP BY 1),
rs AS (SELECT dim_name, count(*) AS n FROM (SELECT dim_name, sk FROM d WHERE sk IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2) GROUP BY 1)
SELECT d.dim_name,
       CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE bk IS NULL) AS BIGINT) AS null_business_keys,
       CAST(coalesce(any_value(rb.n), 0) AS BIGINT) AS repeated_business_keys,
       CAST(coalesce(any_value(rs.n), 0) AS BIGINT) AS repeated_surrogate_keys,
       CAST(max(sk) AS BIGINT) AS max_key
FROM d LEFT JOIN rb ON d.dim_name = rb.dim_name LEFT JOIN rs ON d.dim_name = rs.dim_name
GROUP BY d.dim_name
