-- Branch dimension after merging the increment one Date_ID at a time, in ascending order.
-- The last day holding an id sets its name; new ids are keyed by first day, then id.
WITH mark AS (
  SELECT max(last_load) AS m FROM watermarks
  WHERE source_name = 'carsales_raw' AND status = 'succeeded'
),
inc AS (
  SELECT Branch_ID, BranchName, Date_ID FROM carsales_raw
  WHERE Branch_ID IS NOT NULL AND Date_ID IS NOT NULL
    AND (Date_ID > (SELECT m FROM mark) OR (SELECT m FROM mark) IS NULL)
),
named AS (
  SELECT Branch_ID AS branch_id, BranchName FROM (
    SELECT Branch_ID, BranchName,
           row_number() OVER (PARTITION BY Branch_ID ORDER BY Date_ID DESC, BranchName DESC NULLS LAST) AS rn
    FROM inc) s
  WHERE rn = 1
),
firsts AS (SELECT Branch_ID AS branch_id, min(Date_ID) AS first_day FROM inc GROUP BY Branch_ID),
top AS (SELECT coalesce(max(dim_branch_key), 0) AS k FROM gold_dim_branch)
SELECT t.branch_id,
       CASE WHEN n.branch_id IS NOT NULL THEN n.BranchName ELSE t.BranchName END AS BranchName,
       t.dim_branch_key
FROM gold_dim_branch t LEFT JOIN named n ON t.branch_id = n.branch_id
UNION ALL
SELECT n.branch_id, n.BranchName,
       CAST((SELECT k FROM top) + row_number() OVER (ORDER BY f.first_day, n.branch_id) AS BIGINT)
FROM named n JOIN firsts f ON n.branch_id = f.branch_id
WHERE NOT EXISTS (SELECT 1 FROM gold_dim_branch t WHERE t.branch_id = n.branch_id)
