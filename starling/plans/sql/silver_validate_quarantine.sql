-- Every raw row with the first failing validation rule, if any.
WITH checked AS (
  SELECT *,
    CASE
      WHEN Branch_ID IS NULL OR Dealer_ID IS NULL OR Model_ID IS NULL OR Date_ID IS NULL THEN 'null_key'
      WHEN NOT (length(Date_ID) = 10 AND regexp_full_match(Date_ID, 'DT[0-9]{8}')
                AND try_strptime(substr(Date_ID, 3, 8), '%Y%m%d') IS NOT NULL) THEN 'bad_date'
      WHEN Revenue IS NULL OR Units_Sold IS NULL THEN 'null_measure'
      WHEN Units_Sold < 0 THEN 'negative_units'
    END AS reject_reason
  FROM carsales_raw
)
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, BranchName, DealerName, landed_at,
       reject_reason IS NULL AS is_valid, reject_reason
FROM checked
