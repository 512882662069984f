-- Gold model rows whose stored category differs from the text of the id before its first '-'.
SELECT model_id, model_category, split_part(model_id, '-', 1) AS derived_category, dim_model_key
FROM gold_dim_model
WHERE model_id IS NOT NULL AND model_category IS DISTINCT FROM split_part(model_id, '-', 1)
