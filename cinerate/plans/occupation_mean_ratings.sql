WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5)
SELECT lower(trim(v.occupation)) AS occupation, count(DISTINCT t.user_id) AS viewers, count(*) AS ratings,
       avg(t.rating) AS mean_rating
FROM train t JOIN viewers v USING (user_id) GROUP BY lower(trim(v.occupation))
