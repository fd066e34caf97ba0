WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5)
SELECT user_id, count(*) AS ratings, count(DISTINCT item_id) AS items, avg(rating) AS mean_rating,
       min(rating) AS min_rating, max(rating) AS max_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM train GROUP BY user_id
