-- Raw rows of the default backfill range DT20221130 < Date_ID <= DT20221231.
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, BranchName, DealerName, landed_at
FROM carsales_raw
WHERE Date_ID IS NOT NULL AND Date_ID > 'DT20221130' AND Date_ID <= 'DT20221231'
