WITH parsed AS (
  SELECT file_name, line_no, line, f,
         len(f) >= 3
         AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
         AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
         AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND TRY_CAST(f[3] AS DOUBLE) BETWEEN 1 AND 5 AS ok
  FROM (SELECT *, list_transform(string_split(line, chr(9)), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
        FROM rating_lines))
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id, CAST(f[3] AS DOUBLE) AS rating
FROM parsed WHERE ok AND NOT EXISTS (SELECT 1 FROM parsed WHERE NOT ok)
