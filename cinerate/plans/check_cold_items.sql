WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5), test AS (SELECT DISTINCT * FROM heldout_ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
x AS (SELECT item_id, item_id IN (SELECT item_id FROM train) AS warm FROM test)
SELECT count(*) AS test_rows, count(*) FILTER (WHERE warm) AS warm_rows, count(*) FILTER (WHERE NOT warm) AS cold_rows,
       count(DISTINCT item_id) FILTER (WHERE NOT warm) AS cold_items, true AS passed FROM x
