-- Silver: every raw row plus model_category and RevPerUnit.
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, BranchName, DealerName, landed_at,
       CASE WHEN strpos(Model_ID, '-') > 0 THEN substr(Model_ID, 1, strpos(Model_ID, '-') - 1)
            ELSE Model_ID END AS model_category,
       CASE WHEN Units_Sold = 0 THEN NULL ELSE Revenue::DOUBLE / Units_Sold::DOUBLE END AS RevPerUnit
FROM carsales_raw
