SELECT make_date(CAST(substr(col, 3, 4) AS INTEGER), CAST(substr(col, 8, 2) AS INTEGER), 1) AS month,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE value <= 0) AS BIGINT) AS n_nonpos,
       CAST(count(*) AS BIGINT) AS n_zones
FROM (SELECT zone_id, COLUMNS('^m_[0-9]{4}_[0-9]{2}$') FROM zone_values_wide)
      UNPIVOT INCLUDE NULLS (value FOR col IN (COLUMNS('^m_[0-9]{4}_[0-9]{2}$')))
GROUP BY col
