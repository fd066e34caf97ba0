WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5)
SELECT rating, count(*) AS rows, count(*) / (SELECT count(*) FROM train) AS share FROM train GROUP BY rating
