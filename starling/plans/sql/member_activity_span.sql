-- First and last valid sale day, active days and rows per branch.
SELECT Branch_ID, min(CAST(try_strptime(substr(Date_ID, 3, 8), '%Y%m%d') AS DATE)) AS first_day, max(CAST(try_strptime(substr(Date_ID, 3, 8), '%Y%m%d') AS DATE)) AS last_day, count(DISTINCT CAST(try_strptime(substr(Date_ID, 3, 8), '%Y%m%d') AS DATE)) AS active_days, count(*) AS sale_rows
FROM carsales_raw WHERE Branch_ID IS NOT NULL AND length(Date_ID) = 10 AND regexp_full_match(Date_ID, 'DT[0-9]{8}') AND try_strptime(substr(Date_ID, 3, 8), '%Y%m%d') IS NOT NULL GROUP BY 1
