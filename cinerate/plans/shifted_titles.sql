WITH tr AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
days AS (SELECT item_id, (rated_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n, sum(rating) AS s FROM tr GROUP BY ALL),
items AS (SELECT item_id, count(*) AS n, sum(rating) AS s, stddev_pop(rating) AS sd FROM tr GROUP BY item_id HAVING min(rating) < max(rating)),
before AS (SELECT item_id, day, sum(n) OVER w AS b, sum(s) OVER w AS sb FROM days WINDOW w AS (PARTITION BY item_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
splits AS (SELECT item_id, day AS shift_day, b::BIGINT AS ratings_before, (n - b)::BIGINT AS ratings_after, sb / b AS mean_before, (s - sb) / (n - b) AS mean_after,
  abs((s - sb) / (n - b) - sb / b) * sqrt(b * (n - b) / n) / sd AS strength FROM before JOIN items USING (item_id) WHERE b IS NOT NULL)
SELECT *, round(strength, 6) >= 5 AS shifted FROM splits QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY round(strength, 6) DESC, shift_day) = 1
