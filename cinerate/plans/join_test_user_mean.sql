WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5), test AS (SELECT DISTINCT * FROM heldout_ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5), um AS (SELECT user_id, avg(rating) AS m FROM train GROUP BY user_id)
SELECT user_id, item_id, rating, CASE WHEN um.m IS NULL THEN error('a test rating''s user has no training rating') ELSE um.m END AS user_mean
FROM test LEFT JOIN um USING (user_id)
