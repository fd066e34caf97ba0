WITH v AS (SELECT * FROM ratings WHERE rating BETWEEN 1 AND 5 AND NOT isnan(rating)),
c AS (SELECT user_id, item_id, rating FROM v
      QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, received_at DESC, rating DESC) = 1),
m AS (SELECT *, avg(rating) OVER (PARTITION BY user_id) AS m FROM c),
d AS (SELECT user_id, item_id,
             (rating - m) / CASE WHEN rating > m THEN 5 - m WHEN rating < m THEN m - 1 ELSE 1 END AS d FROM m),
n AS (SELECT item_id, sum(d * d) AS n FROM d GROUP BY item_id),
p AS (SELECT a.item_id, b.item_id AS similar_item_id, sum(a.d * b.d) AS dot, count(*) AS common_viewers
      FROM d a JOIN d b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL HAVING count(*) >= 5),
s AS (SELECT p.item_id, similar_item_id, dot / sqrt(x.n * y.n) AS similarity, common_viewers
      FROM p JOIN n x ON x.item_id = p.item_id JOIN n y ON y.item_id = similar_item_id WHERE x.n > 0 AND y.n > 0)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 6) DESC, similar_item_id) AS INT) AS rank,
       similar_item_id, similarity, common_viewers
FROM s WHERE round(similarity, 6) > 0 QUALIFY rank <= 10
