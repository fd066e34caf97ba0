SELECT 'ratings' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE rating IS NULL) AS null_rating,
       count(*) FILTER (WHERE isnan(rating)) AS nan_rating,
       count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND (rating < 1 OR rating > 5)) AS out_of_range,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeat_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5))
         - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5)) AS repeated_pair_rows,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM viewers)) AS unknown_users,
       count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM movies)) AS unknown_items,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(rated_at) > 3600000000) AS late_rows
FROM ratings
UNION ALL
SELECT 'heldout_ratings' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE rating IS NULL) AS null_rating,
       count(*) FILTER (WHERE isnan(rating)) AS nan_rating,
       count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND (rating < 1 OR rating > 5)) AS out_of_range,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM heldout_ratings)) AS repeat_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM heldout_ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5))
         - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM heldout_ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5)) AS repeated_pair_rows,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM viewers)) AS unknown_users,
       count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM movies)) AS unknown_items,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(rated_at) > 3600000000) AS late_rows
FROM heldout_ratings
