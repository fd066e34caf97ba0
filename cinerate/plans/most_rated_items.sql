WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
c AS (SELECT item_id, count(*) AS ratings, avg(rating) AS mean_rating FROM train GROUP BY item_id),
r AS (SELECT *, row_number() OVER (ORDER BY ratings DESC, item_id) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, item_id, mv.title, ratings, mean_rating
FROM r LEFT JOIN movies mv USING (item_id) WHERE rank <= 20
