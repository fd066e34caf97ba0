WITH k AS (
  SELECT item_id, lower(regexp_replace(regexp_replace(title, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS title_key
  FROM movies)
SELECT title_key, list_sort(list(item_id)) AS item_ids, count(*) AS copies FROM k GROUP BY title_key HAVING count(*) > 1
