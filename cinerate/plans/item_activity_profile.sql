WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5)
SELECT item_id, count(*) AS ratings, count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM train GROUP BY item_id
