WITH fields AS (
  SELECT profile_id, line_no, line,
         list_transform(regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1),
           lambda x: CASE WHEN length(trim(x)) >= 2 AND starts_with(trim(x), '"') AND ends_with(trim(x), '"')
                     THEN replace(substr(trim(x), 2, length(trim(x)) - 2), '""', '"') ELSE trim(x) END) AS f
  FROM profile_lines),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS item,
         CASE WHEN len(f) >= 3 AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(f[3] AS DOUBLE) END AS v
  FROM fields),
parsed AS (
  SELECT profile_id, line_no, line, item AS item_id, f[2] AS title,
         CASE WHEN v BETWEEN 1 AND 5 THEN v END AS rating,
         coalesce(len(f) IN (2, 3) AND item IS NOT NULL AND length(f[2]) > 0
           AND (len(f) = 2 OR f[3] = '' OR v = -999 OR v BETWEEN 1 AND 5), false) AS ok
  FROM typed),
per_item AS (SELECT profile_id, item_id, count(*) AS n FROM parsed WHERE ok GROUP BY profile_id, item_id),
report AS (
  SELECT p.profile_id, count(*) AS lines,
         count(*) FILTER (WHERE ok AND rating IS NOT NULL) AS rated,
         count(*) FILTER (WHERE ok AND rating IS NULL) AS unrated,
         count(*) FILTER (WHERE NOT ok) AS malformed,
         coalesce((SELECT count(*) FROM per_item i WHERE i.profile_id = p.profile_id AND i.n > 1), 0) AS repeated_items
  FROM parsed p GROUP BY p.profile_id),
accepted AS (SELECT profile_id FROM report WHERE malformed = 0 AND repeated_items = 0 AND rated > 0),
train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5)
SELECT user_id, item_id, rating FROM train
UNION ALL
SELECT (SELECT max(user_id) + 1 FROM train), item_id, rating FROM parsed
WHERE ok AND rating IS NOT NULL AND profile_id = (SELECT min(profile_id) FROM accepted)
