-- Each branch of the dimension or the increment, classified before the merge.
WITH mark AS (
  SELECT max(last_load) AS m FROM watermarks
  WHERE source_name = 'carsales_raw' AND status = 'succeeded'
),
batch AS (
  SELECT branch_id, BranchName AS batch_name FROM (
    SELECT Branch_ID AS branch_id, BranchName,
           row_number() OVER (PARTITION BY Branch_ID ORDER BY Date_ID DESC, BranchName DESC NULLS LAST) AS rn
    FROM carsales_raw
    WHERE Branch_ID IS NOT NULL AND Date_ID IS NOT NULL
      AND (Date_ID > (SELECT m FROM mark) OR (SELECT m FROM mark) IS NULL)) s
  WHERE rn = 1
),
dim AS (
  SELECT branch_id, count(*) AS dim_rows FROM gold_dim_branch WHERE branch_id IS NOT NULL GROUP BY branch_id
),
renamed AS (
  SELECT DISTINCT d.branch_id FROM gold_dim_branch d JOIN batch b ON d.branch_id = b.branch_id
  WHERE d.BranchName IS DISTINCT FROM b.batch_name
),
ids AS (SELECT branch_id FROM dim UNION SELECT branch_id FROM batch)
SELECT i.branch_id,
       CASE WHEN d.branch_id IS NULL THEN 'new'
            WHEN b.branch_id IS NULL THEN 'absent'
            WHEN r.branch_id IS NOT NULL THEN 'renamed'
            ELSE 'unchanged' END AS change_class,
       CAST(coalesce(d.dim_rows, 0) AS BIGINT) AS dim_rows,
       b.batch_name
FROM ids i
LEFT JOIN dim d ON i.branch_id = d.branch_id
LEFT JOIN batch b ON i.branch_id = b.branch_id
LEFT JOIN renamed r ON i.branch_id = r.branch_id
