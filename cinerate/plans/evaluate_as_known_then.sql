WITH tr AS (SELECT row_number() OVER () AS k, * FROM (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5)),
te AS (SELECT row_number() OVER () AS q, * FROM (SELECT DISTINCT * FROM heldout_ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5)),
every AS (SELECT received_at, sum(n) OVER w AS n, sum(s) OVER w AS s, sum(u) OVER w AS u FROM (
    SELECT received_at, count(*) AS n, sum(rating) AS s, count(*) FILTER (k = first) AS u
    FROM (SELECT *, first_value(k) OVER (PARTITION BY user_id ORDER BY received_at, k) AS first FROM tr) GROUP BY received_at)
  WINDOW w AS (ORDER BY received_at)),
um AS (SELECT DISTINCT user_id, received_at, avg(rating) OVER (PARTITION BY user_id ORDER BY received_at) AS m FROM tr),
pairs AS (SELECT te.q, te.rated_at, tr.user_id, tr.rating FROM te JOIN tr ON tr.item_id = te.item_id AND tr.received_at < te.rated_at),
dev AS (SELECT q, pairs.rating, (pairs.rating - m) / (CASE WHEN pairs.rating > m THEN 5 - m WHEN pairs.rating < m THEN m - 1 ELSE 1 END) AS d
  FROM pairs ASOF JOIN um ON pairs.user_id = um.user_id AND pairs.rated_at > um.received_at),
it AS (SELECT q, count(*) AS n, avg(rating) AS im, sum(d) AS s FROM dev GROUP BY q),
base AS (SELECT te.q, te.rating, te.rated_at, every.s / every.n AS g, every.u, um.m, it.im, it.s / it.n AS d, (it.s + 0.0013) / (it.n + every.u * 0.0013) AS ds
  FROM te ASOF JOIN every ON te.rated_at > every.received_at
  ASOF LEFT JOIN um ON te.user_id = um.user_id AND te.rated_at > um.received_at
  LEFT JOIN it ON it.q = te.q),
sc AS (SELECT year(rated_at AT TIME ZONE 'UTC')::INTEGER AS year, rating, m IS NULL AS unknown, g AS "global", coalesce(m, g) AS per_user,
    CASE WHEN m IS NULL THEN g ELSE coalesce(im, g) END AS per_item,
    CASE WHEN m IS NULL OR d IS NULL THEN g ELSE m + d * (CASE WHEN m + d > m THEN 5 - m WHEN m + d < m THEN m - 1 ELSE 1 END) END AS baseline,
    CASE WHEN m IS NULL OR ds IS NULL THEN g ELSE m + ds * (CASE WHEN m + ds > m THEN 5 - m WHEN m + ds < m THEN m - 1 ELSE 1 END) END AS baseline_smoothed
  FROM base)
SELECT year, method, count(*) AS test_rows, count(*) FILTER (unknown) AS unknown_users, avg(abs(prediction - rating)) AS mae
FROM (UNPIVOT sc ON "global", per_user, per_item, baseline, baseline_smoothed INTO NAME method VALUE prediction) GROUP BY year, method
