-- Rows and revenues per sales grain of the raw feed.
SELECT Branch_ID, Dealer_ID, Model_ID, Date_ID,
       count(Revenue) AS revenue_count, count(*) AS row_count, count(DISTINCT Revenue) AS distinct_revenues
FROM carsales_raw
GROUP BY Branch_ID, Dealer_ID, Model_ID, Date_ID
