-- The gold fact with every dimension's ids and attributes.
SELECT f.Revenue, f.Units_Sold, f.RevPerUnit, b.branch_id, b.BranchName, d.dealer_id, d.DealerName,
       m.model_id, m.model_category, t.date_id
FROM gold_fact_sales f
LEFT JOIN gold_dim_branch b ON f.dim_branch_key = b.dim_branch_key
LEFT JOIN gold_dim_dealer d ON f.dim_dealer_key = d.dim_dealer_key
LEFT JOIN gold_dim_model m ON f.dim_model_key = m.dim_model_key
LEFT JOIN gold_dim_date t ON f.dim_date_key = t.dim_date_key
