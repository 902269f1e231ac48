WITH v AS (SELECT * FROM value_feed WHERE value IS NOT NULL AND value > 0 AND vintage > period)
SELECT zone_id, period,
       arg_max(value, struct_pack(vintage := vintage, received_at := received_at, value := value)) AS value,
       max(vintage) AS vintage, CAST(count(DISTINCT vintage) AS INTEGER) AS n_vintages
FROM v GROUP BY zone_id, period
