WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5), test AS (SELECT DISTINCT * FROM heldout_ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5)
SELECT user_id, count(*) AS test_rows, min(rated_at) AS first_rated_at FROM test
WHERE user_id NOT IN (SELECT user_id FROM train) GROUP BY user_id
