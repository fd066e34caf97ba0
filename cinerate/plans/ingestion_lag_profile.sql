SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(rated_at) > 3600000000) AS late_rows,
       CAST(floor(max(epoch_us(received_at) - epoch_us(rated_at)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM ratings GROUP BY 1
