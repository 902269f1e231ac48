WITH target AS (
  SELECT zone_id, make_date(CAST(substr(col, 3, 4) AS INTEGER), CAST(substr(col, 8, 2) AS INTEGER), 1) AS month, value
  FROM (SELECT zone_id, COLUMNS('^m_[0-9]{4}_[0-9]{2}$') FROM zone_values_wide)
      UNPIVOT INCLUDE NULLS (value FOR col IN (COLUMNS('^m_[0-9]{4}_[0-9]{2}$')))),
v AS (SELECT * FROM value_feed WHERE value IS NOT NULL AND value > 0 AND vintage > period),
latest AS (
  SELECT zone_id, period AS month,
         arg_max(value, struct_pack(vintage := vintage, received_at := received_at, value := value)) AS fvalue,
         max(vintage) AS vintage
  FROM v GROUP BY zone_id, period)
SELECT coalesce(t.zone_id, l.zone_id) AS zone_id, coalesce(t.month, l.month) AS month,
       CASE WHEN l.vintage IS NOT NULL THEN l.fvalue ELSE t.value END AS value,
       l.vintage AS vintage,
       CASE WHEN l.vintage IS NOT NULL THEN 'feed' ELSE 'wide' END AS source
FROM target t FULL OUTER JOIN latest l ON t.zone_id = l.zone_id AND t.month = l.month
