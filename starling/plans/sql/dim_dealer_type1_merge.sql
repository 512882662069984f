-- Dealer dimension after a Type 1 merge of the increment above the mark.
WITH mark AS (
  SELECT max(last_load) AS m FROM watermarks
  WHERE source_name = 'carsales_raw' AND status = 'succeeded'
),
inc AS (
  SELECT * FROM carsales_raw
  WHERE Dealer_ID IS NOT NULL AND Date_ID IS NOT NULL
    AND (Date_ID > (SELECT m FROM mark) OR (SELECT m FROM mark) IS NULL)
),
batch AS (
  SELECT dealer_id, DealerName FROM (
    SELECT Dealer_ID AS dealer_id, DealerName,
           row_number() OVER (PARTITION BY Dealer_ID ORDER BY Date_ID DESC, DealerName DESC NULLS LAST) AS rn
    FROM inc) s
  WHERE rn = 1
),
top AS (SELECT coalesce(max(dim_dealer_key), 0) AS k FROM gold_dim_dealer)
SELECT t.dealer_id,
       CASE WHEN b.dealer_id IS NOT NULL THEN b.DealerName ELSE t.DealerName END AS DealerName,
       t.dim_dealer_key
FROM gold_dim_dealer t LEFT JOIN batch b ON t.dealer_id = b.dealer_id
UNION ALL
SELECT b.dealer_id, b.DealerName,
       CAST((SELECT k FROM top) + row_number() OVER (ORDER BY b.dealer_id) AS BIGINT) AS dim_dealer_key
FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM gold_dim_dealer t WHERE t.dealer_id = b.dealer_id)
