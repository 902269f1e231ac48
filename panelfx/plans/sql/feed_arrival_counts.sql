SELECT CAST(received_at AS DATE) AS day, state, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_null, CAST(count(DISTINCT zone_id) AS BIGINT) AS n_zones
FROM value_feed GROUP BY ALL
