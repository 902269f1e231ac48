, v AS (SELECT * FROM value_feed WHERE value IS NOT NULL AND value > 0 AND vintage > period),
latest AS (
  SELECT zone_id, CAST((year(period) - 1960) * 12 + month(period) - 1 AS INTEGER) AS t,
         arg_max(value, struct_pack(vintage := vintage, received_at := received_at, value := value)) AS fvalue
  FROM v GROUP BY zone_id, period)
SELECT p.zone_id, p.t, p.grp, p.ambiguous, coalesce(l.fvalue, p.value) AS value,
       CASE WHEN coalesce(l.fvalue, p.value) > 0 THEN ln(coalesce(l.fvalue, p.value)) END AS ln_value
FROM panel p LEFT JOIN latest l ON p.zone_id = l.zone_id AND p.t = l.t
