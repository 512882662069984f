-- The staging copy: every raw row unchanged.
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, BranchName, DealerName, landed_at
FROM carsales_raw
