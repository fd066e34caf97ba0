WITH recs AS (
  SELECT * FROM (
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
      SELECT p.profile_id, count(*) FILTER (WHERE ok AND rating IS NOT NULL) AS rated,
             count(*) FILTER (WHERE NOT ok) AS malformed,
             coalesce((SELECT count(*) FROM per_item i WHERE i.profile_id = p.profile_id AND i.n > 1), 0) AS repeated_items
      FROM parsed p GROUP BY p.profile_id),
    accepted AS (SELECT profile_id FROM report WHERE malformed = 0 AND repeated_items = 0 AND rated > 0),
    train AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5),
    tsum AS (SELECT sum(rating) AS s, count(*) AS n FROM train),
    um AS (SELECT user_id, avg(rating) AS m FROM train GROUP BY user_id),
    it AS (SELECT t.item_id, avg((t.rating - um.m) / (CASE WHEN t.rating > um.m THEN 5 - um.m WHEN t.rating < um.m THEN um.m - 1 ELSE 1 END)) AS d
           FROM train t JOIN um USING (user_id) GROUP BY t.item_id),
    prof AS (SELECT profile_id, avg(rating) AS m, (tsum.s + sum(rating)) / (tsum.n + count(*)) AS g
             FROM parsed, tsum WHERE ok AND rating IS NOT NULL AND profile_id IN (SELECT profile_id FROM accepted)
             GROUP BY profile_id, tsum.s, tsum.n),
    scores AS (
      SELECT c.profile_id, c.item_id, c.title,
             CASE WHEN it.d IS NULL THEN prof.g
                  ELSE prof.m + it.d * (CASE WHEN prof.m + it.d > prof.m THEN 5 - prof.m WHEN prof.m + it.d < prof.m THEN prof.m - 1 ELSE 1 END) END AS prediction
      FROM parsed c JOIN prof USING (profile_id) LEFT JOIN it USING (item_id)
      WHERE c.ok AND c.rating IS NULL)
    SELECT profile_id, item_id, title,
           row_number() OVER (PARTITION BY profile_id ORDER BY round(prediction, 6) DESC, item_id) AS rank
    FROM scores) WHERE rank <= 5)
SELECT item_id, min(title) AS title, count(*) AS profiles,
       count(*) / (SELECT count(DISTINCT profile_id) FROM recs) AS share, CAST(min(rank) AS INTEGER) AS best_rank
FROM recs GROUP BY item_id
