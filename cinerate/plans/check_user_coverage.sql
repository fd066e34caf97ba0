WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5), test AS (SELECT DISTINCT * FROM heldout_ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
x AS (SELECT test.user_id, test.user_id NOT IN (SELECT user_id FROM train) AS unc FROM test)
SELECT count(*) AS test_rows, count(*) FILTER (WHERE unc) AS uncovered_rows,
       count(DISTINCT user_id) FILTER (WHERE unc) AS uncovered_users, count(*) FILTER (WHERE unc) = 0 AS passed FROM x
