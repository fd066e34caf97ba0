WITH train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
pairs AS (SELECT user_id, item_id, count(*) AS n FROM train GROUP BY user_id, item_id)
SELECT sum(n)::BIGINT AS rows, count(*) AS pairs, count(*) FILTER (WHERE n > 1) AS repeated_pairs,
       sum(n) = count(*) AS passed FROM pairs
