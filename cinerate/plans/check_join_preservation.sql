WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
um AS (SELECT user_id, avg(rating) AS m FROM train GROUP BY user_id),
after AS (SELECT t.* FROM train t JOIN um USING (user_id)),
b AS (SELECT count(*) AS rows_before, count(DISTINCT item_id) AS items_before FROM train),
a AS (SELECT count(*) AS rows_after, count(DISTINCT item_id) AS items_after FROM after)
SELECT rows_before, rows_after, items_before, items_after,
       rows_before = rows_after AND items_before = items_after AS passed
FROM b, a
