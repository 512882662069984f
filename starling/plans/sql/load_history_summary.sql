-- Per source: runs, failures, current mark, last success and exactly repeated runs.
SELECT source_name,
       count(*) AS runs,
       count(*) FILTER (WHERE status = 'failed') AS failed_runs,
       max(last_load) FILTER (WHERE status = 'succeeded') AS current_mark,
       max(updated_at) FILTER (WHERE status = 'succeeded') AS last_success,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM watermarks w2 WHERE w2.source_name = w.source_name)) AS repeated_runs
FROM watermarks w
GROUP BY source_name
