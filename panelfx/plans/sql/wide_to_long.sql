SELECT zone_id,
       CAST((CAST(substr(col, 3, 4) AS INTEGER) - 1960) * 12 + CAST(substr(col, 8, 2) AS INTEGER) - 1 AS INTEGER) AS t,
       make_date(CAST(substr(col, 3, 4) AS INTEGER), CAST(substr(col, 8, 2) AS INTEGER), 1) AS month,
       state, county_name, value
FROM (SELECT zone_id, state, county_name, COLUMNS('^m_[0-9]{4}_[0-9]{2}$') FROM zone_values_wide)
      UNPIVOT INCLUDE NULLS (value FOR col IN (COLUMNS('^m_[0-9]{4}_[0-9]{2}$')))
