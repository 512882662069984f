-- Branch dimension built from empty over every sale dated at or below the mark.
WITH mark AS (
  SELECT max(last_load) AS m FROM watermarks
  WHERE source_name = 'carsales_raw' AND status = 'succeeded'
),
hist AS (
  SELECT * FROM carsales_raw
  WHERE Branch_ID IS NOT NULL AND Date_ID IS NOT NULL AND Date_ID <= (SELECT m FROM mark)
),
named AS (
  SELECT Branch_ID AS branch_id, BranchName FROM (
    SELECT Branch_ID, BranchName,
           row_number() OVER (PARTITION BY Branch_ID ORDER BY Date_ID DESC, BranchName DESC NULLS LAST) AS rn
    FROM hist) s
  WHERE rn = 1
)
SELECT branch_id, BranchName, CAST(row_number() OVER (ORDER BY branch_id) AS BIGINT) AS dim_branch_key
FROM named
