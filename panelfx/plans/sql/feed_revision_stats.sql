WITH v AS (SELECT * FROM value_feed WHERE value IS NOT NULL AND value > 0 AND vintage > period),
r AS (
  SELECT zone_id, period, vintage, arg_max(value, struct_pack(received_at := received_at, value := value)) AS value
  FROM v GROUP BY zone_id, period, vintage),
m AS (SELECT vintage, value, lag(value) OVER (PARTITION BY zone_id, period ORDER BY vintage) AS prior FROM r)
SELECT vintage, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(prior) AS BIGINT) AS n_revisions,
       avg(abs(value - prior) / prior) AS mean_abs_rel
FROM m GROUP BY vintage
