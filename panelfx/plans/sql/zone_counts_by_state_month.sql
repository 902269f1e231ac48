SELECT state,
       CAST((CAST(substr(col, 3, 4) AS INTEGER) - 1960) * 12 + CAST(substr(col, 8, 2) AS INTEGER) - 1 AS INTEGER) AS t,
       CAST(count(CASE WHEN value > 0 THEN 1 END) AS BIGINT) AS n_zones,
       avg(CASE WHEN value > 0 THEN value END) AS mean_value
FROM (SELECT zone_id, state, COLUMNS('^m_[0-9]{4}_[0-9]{2}$') FROM zone_values_wide)
      UNPIVOT INCLUDE NULLS (value FOR col IN (COLUMNS('^m_[0-9]{4}_[0-9]{2}$')))
GROUP BY state, col
