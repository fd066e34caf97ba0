WITH tr AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
te AS (SELECT DISTINCT * FROM heldout_ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
g AS (SELECT avg(rating) AS g, count(DISTINCT user_id) AS u FROM tr),
um AS (SELECT user_id, avg(rating) AS m FROM tr GROUP BY user_id),
dev AS (SELECT t.item_id, t.rating, (t.rating - um.m) / (CASE WHEN t.rating > um.m THEN 5 - um.m WHEN t.rating < um.m THEN um.m - 1 ELSE 1 END) AS d FROM tr t JOIN um USING (user_id)),
it AS (SELECT item_id, avg(rating) AS im, avg(d) AS d, (sum(d) + 0.0013) / (count(*) + (SELECT u FROM g) * 0.0013) AS ds FROM dev GROUP BY item_id),
liked AS (SELECT DISTINCT user_id, item_id FROM te SEMI JOIN movies USING (item_id) ANTI JOIN tr USING (user_id, item_id) WHERE rating >= 4),
vw AS (SELECT user_id, m, count(*) AS liked FROM liked JOIN um USING (user_id) GROUP BY ALL),
sc AS (
  SELECT vw.user_id, mv.item_id, coalesce(it.im, g.g) AS per_item,
         CASE WHEN it.d IS NULL THEN g.g ELSE m + it.d * (CASE WHEN m + it.d > m THEN 5 - m WHEN m + it.d < m THEN m - 1 ELSE 1 END) END AS baseline,
         CASE WHEN it.ds IS NULL THEN g.g ELSE m + it.ds * (CASE WHEN m + it.ds > m THEN 5 - m WHEN m + it.ds < m THEN m - 1 ELSE 1 END) END AS baseline_smoothed
  FROM vw CROSS JOIN (SELECT DISTINCT item_id FROM movies) mv CROSS JOIN g LEFT JOIN it ON it.item_id = mv.item_id
  ANTI JOIN tr ON tr.user_id = vw.user_id AND tr.item_id = mv.item_id),
best AS (
  SELECT method, user_id, item_id FROM (UNPIVOT sc ON per_item, baseline, baseline_smoothed INTO NAME method VALUE prediction)
  QUALIFY row_number() OVER (PARTITION BY method, user_id ORDER BY round(prediction, 6) DESC, item_id) <= 5),
hits AS (SELECT method, user_id, count(*) AS hits FROM best SEMI JOIN liked USING (user_id, item_id) GROUP BY ALL)
SELECT method, (SELECT count(*) FROM vw) AS viewers, (SELECT count(DISTINCT user_id) FROM te ANTI JOIN um USING (user_id)) AS unknown_viewers,
       count(hits.user_id) / (SELECT count(*) FROM vw) AS hit_rate, coalesce(sum(hits / liked), 0) / (SELECT count(*) FROM vw) AS recall
FROM (SELECT unnest(['per_item', 'baseline', 'baseline_smoothed']) AS method) LEFT JOIN hits USING (method) LEFT JOIN vw USING (user_id)
GROUP BY method
