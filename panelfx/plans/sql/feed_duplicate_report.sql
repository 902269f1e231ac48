WITH d AS (SELECT zone_id, state, period, value, vintage, received_at, count(*) AS n FROM value_feed GROUP BY ALL)
SELECT zone_id, period, vintage, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(DISTINCT value) AS BIGINT) AS n_distinct_values,
       count(*) = 1 AS exact
FROM d GROUP BY zone_id, period, vintage HAVING sum(n) > 1
