-- Per gold dimension: distinct ids of the feed up to the mark and of the dimension, and those on one side only.
WITH mark AS (
  SELECT max(last_load) AS m FROM watermarks
  WHERE source_name = 'carsales_raw' AND status = 'succeeded'
),
loaded AS (SELECT * FROM carsales_raw WHERE Date_ID IS NOT NULL AND Date_ID <= (SELECT m FROM mark)),
feed AS (
  SELECT DISTINCT 'dim_branch' AS dim_name, Branch_ID AS id FROM loaded WHERE Branch_ID IS NOT NULL
  UNION ALL SELECT DISTINCT 'dim_dealer', Dealer_ID FROM loaded WHERE Dealer_ID IS NOT NULL
  UNION ALL SELECT DISTINCT 'dim_model', Model_ID FROM loaded WHERE Model_ID IS NOT NULL
  UNION ALL SELECT DISTINCT 'dim_date', Date_ID FROM loaded
),
gold AS (
  SELECT DISTINCT 'dim_branch' AS dim_name, branch_id AS id FROM gold_dim_branch WHERE branch_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'dim_dealer', dealer_id FROM gold_dim_dealer WHERE dealer_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'dim_model', model_id FROM gold_dim_model WHERE model_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'dim_date', date_id FROM gold_dim_date WHERE date_id IS NOT NULL
),
dims AS (SELECT * FROM (VALUES ('dim_branch'), ('dim_dealer'), ('dim_model'), ('dim_date')) v(dim_name))
SELECT d.dim_name,
       CAST((SELECT count(*) FROM feed f WHERE f.dim_name = d.dim_name) AS BIGINT) AS feed_members,
       CAST((SELECT count(*) FROM gold g WHERE g.dim_name = d.dim_name) AS BIGINT) AS gold_members,
       CAST((SELECT count(*) FROM feed f WHERE f.dim_name = d.dim_name
             AND NOT EXISTS (SELECT 1 FROM gold g WHERE g.dim_name = f.dim_name AND g.id = f.id)) AS BIGINT) AS missing_in_gold,
       CAST((SELECT count(*) FROM gold g WHERE g.dim_name = d.dim_name
             AND NOT EXISTS (SELECT 1 FROM feed f WHERE f.dim_name = g.dim_name AND f.id = g.id)) AS BIGINT) AS unknown_to_feed
FROM dims d
