-- Families of feed ids equal after upper-casing and trimming blanks, with two or more spellings.
WITH ids AS (
  SELECT 'branch' AS member_type, Branch_ID AS id FROM carsales_raw WHERE Branch_ID IS NOT NULL
  UNION ALL SELECT 'dealer', Dealer_ID FROM carsales_raw WHERE Dealer_ID IS NOT NULL
  UNION ALL SELECT 'model', Model_ID FROM carsales_raw WHERE Model_ID IS NOT NULL
)
SELECT member_type, upper(trim(id)) AS folded_id, CAST(count(DISTINCT id) AS BIGINT) AS spellings,
       CAST(count(*) AS BIGINT) AS sale_rows
FROM ids
GROUP BY member_type, upper(trim(id))
HAVING count(DISTINCT id) >= 2
