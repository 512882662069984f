-- Branch dimension after a Type 1 merge of the increment above the mark.
WITH mark AS (
  SELECT max(last_load) AS m FROM watermarks
  WHERE source_name = 'carsales_raw' AND status = 'succeeded'
),
inc AS (
  SELECT * FROM carsales_raw
  WHERE Branch_ID IS NOT NULL AND Date_ID IS NOT NULL
    AND (Date_ID > (SELECT m FROM mark) OR (SELECT m FROM mark) IS NULL)
),
batch AS (
  SELECT branch_id, BranchName FROM (
    SELECT Branch_ID AS branch_id, BranchName,
           row_number() OVER (PARTITION BY Branch_ID ORDER BY Date_ID DESC, BranchName DESC NULLS LAST) AS rn
    FROM inc) s
  WHERE rn = 1
),
top AS (SELECT coalesce(max(dim_branch_key), 0) AS k FROM gold_dim_branch)
SELECT t.branch_id,
       CASE WHEN b.branch_id IS NOT NULL THEN b.BranchName ELSE t.BranchName END AS BranchName,
       t.dim_branch_key
FROM gold_dim_branch t LEFT JOIN batch b ON t.branch_id = b.branch_id
UNION ALL
SELECT b.branch_id, b.BranchName,
       CAST((SELECT k FROM top) + row_number() OVER (ORDER BY b.branch_id) AS BIGINT) AS dim_branch_key
FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM gold_dim_branch t WHERE t.branch_id = b.branch_id)
