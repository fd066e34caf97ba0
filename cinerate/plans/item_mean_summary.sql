WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
means AS (SELECT item_id, avg(rating) AS m FROM train GROUP BY item_id)
SELECT min(m) AS min_mean, max(m) AS max_mean, avg(m) AS avg_mean, count(*) AS items FROM means
