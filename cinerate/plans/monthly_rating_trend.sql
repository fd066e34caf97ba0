WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5)
SELECT CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS month, count(*) AS ratings,
       count(DISTINCT user_id) AS users, avg(rating) AS mean_rating
FROM train GROUP BY 1
