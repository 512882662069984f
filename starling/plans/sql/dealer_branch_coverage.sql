-- Distinct dealers and models and sale rows per branch.
SELECT Branch_ID, count(DISTINCT Dealer_ID) AS dealers, count(DISTINCT Model_ID) AS models, count(*) AS sale_rows
FROM carsales_raw WHERE Branch_ID IS NOT NULL GROUP BY 1
