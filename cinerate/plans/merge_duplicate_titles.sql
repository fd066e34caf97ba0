WITH k AS (SELECT item_id, lower(trim(regexp_replace(title, '[\s\x0B\x{85}\p{Z}]+', ' ', 'g'))) AS title_key FROM movies),
known AS (SELECT item_id, CASE WHEN title_key IN ('', 'unknown') THEN item_id ELSE min(item_id) OVER (PARTITION BY title_key) END AS known_by FROM k),
v AS (SELECT user_id, coalesce(known_by, item_id) AS item_id, rating, rated_at, received_at
      FROM ratings LEFT JOIN known USING (item_id) WHERE rating BETWEEN 1 AND 5 AND NOT isnan(rating))
SELECT user_id, item_id, rating, rated_at, received_at FROM v
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, received_at DESC, rating DESC) = 1
