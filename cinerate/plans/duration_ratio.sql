WITH m AS (SELECT DISTINCT ON (timing_id) * FROM method_timings ORDER BY timing_id),
s AS (SELECT session_id, method, avg(duration_us) AS mean_us FROM m WHERE duration_us IS NOT NULL
      GROUP BY session_id, method)
SELECT session_id, max(mean_us) FILTER (WHERE method = 'baseline') / max(mean_us) FILTER (WHERE method = 'global')
       AS baseline_to_global
FROM s GROUP BY session_id
