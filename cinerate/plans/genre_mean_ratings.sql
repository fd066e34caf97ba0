WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
g AS (SELECT DISTINCT item_id, unnest(genres) AS genre FROM movies)
SELECT genre, count(*) AS ratings, count(DISTINCT item_id) AS items, avg(rating) AS mean_rating
FROM train JOIN g USING (item_id) GROUP BY genre
