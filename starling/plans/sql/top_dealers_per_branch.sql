-- The three highest-revenue dealers of each branch.
SELECT Branch_ID, CAST(rank AS INTEGER) AS rank, Dealer_ID, revenue FROM (
  SELECT Branch_ID, Dealer_ID, revenue,
         row_number() OVER (PARTITION BY Branch_ID ORDER BY revenue DESC NULLS LAST, Dealer_ID ASC) AS rank
  FROM (SELECT Branch_ID, Dealer_ID, CAST(sum(Revenue) AS BIGINT) AS revenue FROM carsales_raw
        WHERE Branch_ID IS NOT NULL AND Dealer_ID IS NOT NULL GROUP BY 1, 2) t) r
WHERE rank <= 3
