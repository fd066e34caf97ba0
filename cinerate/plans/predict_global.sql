WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5), test AS (SELECT DISTINCT * FROM heldout_ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5)
SELECT user_id, item_id, rating, rated_at, (SELECT avg(rating) FROM train) AS prediction FROM test
