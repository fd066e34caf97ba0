WITH m AS (SELECT DISTINCT ON (timing_id) * FROM method_timings ORDER BY timing_id)
SELECT session_id, method, count(*) AS runs, min(duration_us) AS min_us, max(duration_us) AS max_us,
       avg(duration_us) AS mean_us, stddev_pop(duration_us) AS stddev_us
FROM m WHERE duration_us IS NOT NULL GROUP BY session_id, method
