WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5), test AS (SELECT DISTINCT * FROM heldout_ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
im AS (SELECT item_id, avg(rating) AS m FROM train GROUP BY item_id)
SELECT user_id, item_id, rating, im.m AS item_mean FROM test LEFT JOIN im USING (item_id)
