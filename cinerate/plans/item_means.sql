WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5)
SELECT item_id, avg(rating) AS item_mean, count(*) AS ratings FROM train GROUP BY item_id
