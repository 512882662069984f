-- Branch and dealer ids carrying two or more names in the open increment.
WITH mark AS (
  SELECT max(last_load) AS m FROM watermarks
  WHERE source_name = 'carsales_raw' AND status = 'succeeded'
),
inc AS (
  SELECT * FROM carsales_raw
  WHERE Date_ID IS NOT NULL AND (Date_ID > (SELECT m FROM mark) OR (SELECT m FROM mark) IS NULL)
),
named AS (
  SELECT 'branch' AS member_type, Branch_ID AS member_id, BranchName AS name, Date_ID FROM inc WHERE Branch_ID IS NOT NULL
  UNION ALL
  SELECT 'dealer', Dealer_ID, DealerName, Date_ID FROM inc WHERE Dealer_ID IS NOT NULL
),
counts AS (
  SELECT member_type, member_id, count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS name_count
  FROM named GROUP BY member_type, member_id
),
chosen AS (
  SELECT member_type, member_id, name AS chosen_name FROM (
    SELECT *, row_number() OVER (PARTITION BY member_type, member_id ORDER BY Date_ID DESC, name DESC NULLS LAST) AS rn
    FROM named) s WHERE rn = 1
)
SELECT c.member_type, c.member_id, CAST(c.name_count AS BIGINT) AS name_count, h.chosen_name
FROM counts c JOIN chosen h USING (member_type, member_id)
WHERE c.name_count >= 2
