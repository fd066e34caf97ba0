WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
g AS (SELECT avg(rating) AS g FROM train),
u AS (SELECT count(*) AS n, count(*) FILTER (WHERE abs(m - g.g) < 0.5) AS c
      FROM (SELECT avg(rating) AS m FROM train GROUP BY user_id), g),
i AS (SELECT count(*) AS n, count(*) FILTER (WHERE abs(m - g.g) < 0.5) AS c
      FROM (SELECT avg(rating) AS m FROM train GROUP BY item_id), g)
SELECT u.n AS users, u.c AS users_close, u.c / u.n AS users_close_ratio,
       i.n AS items, i.c AS items_close, i.c / i.n AS items_close_ratio FROM u, i
