WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
g AS (SELECT avg(rating) AS g, min(rating) AS lo, max(rating) AS hi FROM train),
u AS (SELECT min(m) AS mn, max(m) AS mx, avg(m) AS av, count(*) FILTER (WHERE abs(m - g.g) < 0.5) / count(*) AS r
      FROM (SELECT avg(rating) AS m FROM train GROUP BY user_id), g),
i AS (SELECT min(m) AS mn, max(m) AS mx, avg(m) AS av, count(*) FILTER (WHERE abs(m - g.g) < 0.5) / count(*) AS r
      FROM (SELECT avg(rating) AS m FROM train GROUP BY item_id), g)
SELECT g.g AS global_mean, u.mn AS user_mean_min, u.mx AS user_mean_max, u.av AS user_mean_avg,
       abs(g.lo - g.g) < 0.5 AND abs(g.hi - g.g) < 0.5 AS users_all_close, u.r AS users_close_ratio,
       i.mn AS item_mean_min, i.mx AS item_mean_max, i.av AS item_mean_avg,
       abs(g.lo - g.g) < 0.5 AND abs(g.hi - g.g) < 0.5 AS items_all_close, i.r AS items_close_ratio
FROM g, u, i
