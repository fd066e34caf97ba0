WITH v AS (SELECT * FROM ratings WHERE rating BETWEEN 1 AND 5 AND NOT isnan(rating)),
c AS (SELECT user_id, item_id, rating FROM v
      QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, received_at DESC, rating DESC) = 1),
m AS (SELECT *, avg(rating) OVER (PARTITION BY user_id) AS m FROM c),
d AS (SELECT user_id, item_id,
             (rating - m) / CASE WHEN rating > m THEN 5 - m WHEN rating < m THEN m - 1 ELSE 1 END AS d FROM m),
n AS (SELECT item_id, sum(d * d) AS n, count(*) AS viewers FROM d GROUP BY item_id),
p AS (SELECT a.item_id, b.item_id AS other, sum(a.d * b.d) AS dot
      FROM d a JOIN d b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL HAVING count(*) >= 5),
s AS (SELECT p.item_id, other, dot / sqrt(x.n * y.n) AS similarity
      FROM p JOIN n x ON x.item_id = p.item_id JOIN n y ON y.item_id = other WHERE x.n > 0 AND y.n > 0),
l AS (SELECT * FROM s WHERE round(similarity, 6) > 0
      QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 6) DESC, other) <= 10),
t AS (SELECT user_id, other AS item_id, sum(similarity * d) AS score FROM d JOIN l USING (item_id) GROUP BY ALL
      HAVING round(sum(similarity * d), 6) > 0),
e AS (SELECT u.user_id, n.item_id, n.viewers, t.score
      FROM (SELECT DISTINCT user_id FROM d) u CROSS JOIN n
      LEFT JOIN t ON t.user_id = u.user_id AND t.item_id = n.item_id
      WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.user_id = u.user_id AND d.item_id = n.item_id)),
r AS (SELECT user_id, item_id, score,
             CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC NULLS LAST,
                  CASE WHEN score IS NULL THEN viewers END DESC, item_id) AS INT) AS rank
      FROM e QUALIFY rank <= 5)
SELECT user_id, rank, r.item_id, title, score FROM r LEFT JOIN movies USING (item_id)
