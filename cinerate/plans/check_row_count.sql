SELECT 'ratings' AS table_name, count(*) AS rows, 100000 AS expected, count(*) = 100000 AS passed FROM ratings
