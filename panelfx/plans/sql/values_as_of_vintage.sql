WITH v AS (SELECT * FROM value_feed WHERE value IS NOT NULL AND value > 0 AND vintage > period AND vintage <= DATE '2019-06-01')
SELECT zone_id, period,
       arg_max(value, struct_pack(vintage := vintage, received_at := received_at, value := value)) AS value,
       max(vintage) AS vintage
FROM v GROUP BY zone_id, period
