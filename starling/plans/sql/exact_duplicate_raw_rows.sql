-- Raw rows that occur more than once, identical in every column.
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, BranchName, DealerName, landed_at,
       count(*) AS copies
FROM carsales_raw
GROUP BY ALL
HAVING count(*) >= 2
