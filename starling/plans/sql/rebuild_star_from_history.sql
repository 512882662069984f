-- Branch dimension rebuilt from empty by merging the feed one Date_ID month at a time.
-- The last month holding an id sets its name; new ids are keyed by first month, then id.
WITH rows AS (
  SELECT Branch_ID, BranchName, Date_ID, substr(Date_ID, 1, 8) AS batch
  FROM carsales_raw
  WHERE Branch_ID IS NOT NULL AND length(Date_ID) >= 8
),
named AS (
  SELECT Branch_ID, BranchName FROM (
    SELECT Branch_ID, BranchName,
           row_number() OVER (PARTITION BY Branch_ID
                              ORDER BY batch DESC, Date_ID DESC, BranchName DESC NULLS LAST) AS rn
    FROM rows) s
  WHERE rn = 1
),
firsts AS (SELECT Branch_ID, min(batch) AS first_batch FROM rows GROUP BY Branch_ID)
SELECT n.Branch_ID AS branch_id, n.BranchName,
       CAST(row_number() OVER (ORDER BY f.first_batch, n.Branch_ID) AS BIGINT) AS dim_branch_key
FROM named n JOIN firsts f ON n.Branch_ID = f.Branch_ID
