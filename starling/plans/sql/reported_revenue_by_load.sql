-- For each past load, the sales it knew per sale month: landed by then and dated up to its mark.
WITH runs AS (SELECT updated_at AS load_at, last_load FROM watermarks WHERE source_name = 'carsales_raw' AND status = 'succeeded'),
loads AS (SELECT load_at, (SELECT max(last_load) FROM runs r WHERE r.load_at <= l.load_at) AS mark FROM (SELECT DISTINCT load_at FROM runs) l),
known AS (
  SELECT load_at, substr(Date_ID, 1, 8) AS sale_month, coalesce(max(Revenue), 0) AS revenue
  FROM loads JOIN carsales_raw ON landed_at <= load_at AND Date_ID <= mark
  WHERE length(Date_ID) >= 8 GROUP BY load_at, Branch_ID, Dealer_ID, Model_ID, Date_ID
),
months AS (SELECT load_at, sale_month, count(*) AS sales, sum(revenue)::BIGINT AS revenue FROM known GROUP BY ALL)
SELECT *, revenue - coalesce(lag(revenue) OVER (PARTITION BY sale_month ORDER BY load_at), 0) AS revenue_change FROM months
