-- One row per name a branch had: a longest run of named days with one plain name, and the sales dated within it.
WITH dated AS (
  SELECT Branch_ID AS branch_id, BranchName, Revenue, lower(trim(BranchName, ' ')) AS plain,
         try_strptime(substr(Date_ID, 3, 8), '%Y%m%d')::DATE AS day
  FROM carsales_raw WHERE Branch_ID IS NOT NULL AND regexp_full_match(Date_ID, 'DT[0-9]{8}')
),
sales AS (SELECT * FROM dated WHERE day IS NOT NULL),
named AS (SELECT branch_id, day, max(plain) AS plain FROM sales WHERE plain IS NOT NULL GROUP BY ALL),
changes AS (SELECT *, lag(plain) OVER (PARTITION BY branch_id ORDER BY day) AS previous FROM named),
starts AS (SELECT branch_id, plain, day FROM changes WHERE previous IS NULL OR previous <> plain),
versions AS (
  SELECT branch_id, plain, CASE WHEN row_number() OVER w > 1 THEN day END AS valid_from,
         (lead(day) OVER w - INTERVAL 1 DAY)::DATE AS valid_to
  FROM starts WINDOW w AS (PARTITION BY branch_id ORDER BY day)
  UNION ALL SELECT DISTINCT branch_id, NULL, NULL::DATE, NULL::DATE FROM sales WHERE branch_id NOT IN (SELECT branch_id FROM starts)
)
SELECT row_number() OVER (ORDER BY v.branch_id, v.valid_from NULLS FIRST) AS branch_version_key, v.branch_id,
       max(s.BranchName) FILTER (WHERE s.plain = v.plain) AS BranchName, v.valid_from, v.valid_to,
       count(*) AS sale_rows, coalesce(sum(s.Revenue), 0)::BIGINT AS revenue
FROM versions v JOIN sales s ON s.branch_id = v.branch_id
  AND s.day >= coalesce(v.valid_from, DATE '0001-01-01') AND s.day <= coalesce(v.valid_to, DATE '9999-12-31')
GROUP BY v.branch_id, v.plain, v.valid_from, v.valid_to
