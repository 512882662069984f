-- Silver in which each id has one spelling: the one on most rows, ties to the first in code-point order.
WITH spelled AS (
  SELECT 'Branch_ID' AS col, Branch_ID AS id FROM carsales_raw UNION ALL
  SELECT 'Dealer_ID', Dealer_ID FROM carsales_raw UNION ALL
  SELECT 'Model_ID', Model_ID FROM carsales_raw
),
counted AS (
  SELECT col, id, translate(trim(id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS same, count(*) AS n
  FROM spelled WHERE id IS NOT NULL GROUP BY ALL
),
chosen AS (
  SELECT col, id, first_value(id) OVER (PARTITION BY col, same ORDER BY n DESC, id) AS new_id FROM counted
)
SELECT b.new_id AS Branch_ID, d.new_id AS Dealer_ID, m.new_id AS Model_ID, Revenue, Units_Sold, Date_ID, BranchName, DealerName, landed_at,
       split_part(m.new_id, '-', 1) AS model_category,
       CASE WHEN Units_Sold = 0 THEN NULL ELSE Revenue::DOUBLE / Units_Sold::DOUBLE END AS RevPerUnit
FROM carsales_raw r
LEFT JOIN chosen b ON b.col = 'Branch_ID' AND b.id = r.Branch_ID
LEFT JOIN chosen d ON d.col = 'Dealer_ID' AND d.id = r.Dealer_ID
LEFT JOIN chosen m ON m.col = 'Model_ID' AND m.id = r.Model_ID
