-- One row per sale record (all columns but landed_at equal, NULL equal to NULL) with its first arrival.
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, BranchName, DealerName, min(landed_at) AS landed_at
FROM carsales_raw
GROUP BY Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, BranchName, DealerName
