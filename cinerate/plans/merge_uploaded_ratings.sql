WITH parsed AS (
  SELECT f, len(f) >= 3
         AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
         AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
         AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND TRY_CAST(f[3] AS DOUBLE) BETWEEN 1 AND 5 AS ok
  FROM (SELECT list_transform(string_split(line, chr(9)), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
        FROM rating_lines)),
both_sources AS (
  SELECT user_id, item_id, rating, rated_at, received_at, 'feed' AS source
  FROM ratings WHERE rating BETWEEN 1 AND 5 AND NOT isnan(rating)
  UNION ALL
  SELECT CAST(f[1] AS BIGINT), CAST(f[2] AS BIGINT), CAST(f[3] AS DOUBLE),
         CASE WHEN regexp_full_match(f[4], '[0-9]{1,11}') THEN make_timestamp(CAST(f[4] AS BIGINT) * 1000000) END, NULL, 'upload'
  FROM parsed WHERE ok)
SELECT user_id, item_id, rating, rated_at, source FROM both_sources
QUALIFY row_number() OVER (PARTITION BY user_id, item_id
                           ORDER BY rated_at DESC NULLS LAST, source, received_at DESC NULLS LAST, rating DESC) = 1
