-- Every name each branch and dealer id carried, with first and last Date_ID and rows.
SELECT 'branch' AS member_type, Branch_ID AS member_id, BranchName AS name,
       min(Date_ID) AS first_date_id, max(Date_ID) AS last_date_id, CAST(count(*) AS BIGINT) AS sale_rows
FROM carsales_raw WHERE Branch_ID IS NOT NULL GROUP BY Branch_ID, BranchName
UNION ALL
SELECT 'dealer', Dealer_ID, DealerName, min(Date_ID), max(Date_ID), CAST(count(*) AS BIGINT)
FROM carsales_raw WHERE Dealer_ID IS NOT NULL GROUP BY Dealer_ID, DealerName
