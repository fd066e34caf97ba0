WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
total AS (SELECT count(*) AS n FROM train),
u AS (SELECT 'user_id' AS key_column, user_id AS key, count(*) AS rows FROM train GROUP BY user_id),
i AS (SELECT 'item_id' AS key_column, item_id AS key, count(*) AS rows FROM train GROUP BY item_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY key_column ORDER BY rows DESC, key) AS rank
  FROM (SELECT * FROM u UNION ALL SELECT * FROM i))
SELECT key_column, CAST(rank AS INTEGER) AS rank, key, rows, rows / (SELECT n FROM total) AS share
FROM ranked WHERE rank <= 10
