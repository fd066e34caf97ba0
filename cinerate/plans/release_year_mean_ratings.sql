WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5)
SELECT CAST(year(mv.released_on) AS INTEGER) AS release_year, count(DISTINCT t.item_id) AS items, count(*) AS ratings,
       avg(t.rating) AS mean_rating
FROM train t JOIN movies mv USING (item_id) GROUP BY 1
