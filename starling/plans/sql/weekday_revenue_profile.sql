-- Revenue, units and rows by ISO weekday of valid sale days.
SELECT CAST(isodow(CAST(try_strptime(substr(Date_ID, 3, 8), '%Y%m%d') AS DATE)) AS INTEGER) AS iso_weekday, CAST(coalesce(sum(Revenue), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(Units_Sold), 0) AS BIGINT) AS units, count(*) AS sale_rows
FROM carsales_raw WHERE length(Date_ID) = 10 AND regexp_full_match(Date_ID, 'DT[0-9]{8}') AND try_strptime(substr(Date_ID, 3, 8), '%Y%m%d') IS NOT NULL GROUP BY 1
