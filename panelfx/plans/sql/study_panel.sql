SELECT l.zone_id, l.t, CAST(date '1960-01-01' + to_months(l.t) AS DATE) AS month, l.city, l.county_name,
       CAST(coalesce(x.grp, 0) AS INTEGER) AS grp,
       CASE coalesce(x.grp, 0) WHEN 0 THEN 'Control' WHEN 1 THEN 'Newly affected' WHEN 2 THEN 'Lost noise'
                               WHEN 3 THEN 'Always affected' END AS grp_label,
       CAST(coalesce(x.ambiguous, 0) AS INTEGER) AS ambiguous,
       l.value,
       CASE WHEN l.value > 0 THEN ln(l.value) END AS ln_value,
       CAST(l.t >= d.shock AS INTEGER) AS post_shock,
       CAST(l.t >= d.reversal AS INTEGER) AS post_reversal,
       CAST(greatest(0, l.t - d.shock + 1) AS INTEGER) AS post_t,
       CAST(greatest(0, l.t - d.reversal + 1) AS INTEGER) AS rev_t,
       CAST(floor((l.t - d.shock) / 12.0) AS INTEGER) AS event_year
FROM (
  SELECT zone_id, city, county_name,
         CAST((CAST(substr(col, 3, 4) AS INTEGER) - 1960) * 12 + CAST(substr(col, 8, 2) AS INTEGER) - 1 AS INTEGER) AS t,
         value
  FROM (
      SELECT * FROM zone_values_wide w
      WHERE w.state = (SELECT min(state) FROM study_areas WHERE study_id = 'metro_corridor')
        AND lower(trim(w.county_name)) IN (SELECT lower(trim(county_name)) FROM study_areas WHERE study_id = 'metro_corridor')
  ) UNPIVOT INCLUDE NULLS (value FOR col IN (COLUMNS('^m_[0-9]{4}_[0-9]{2}$')))
) l
CROSS JOIN (
  SELECT max(CASE WHEN event = 'window_start' THEN t END) AS ws, max(CASE WHEN event = 'window_end' THEN t END) AS we,
         max(CASE WHEN event = 'shock' THEN t END) AS shock, max(CASE WHEN event = 'reversal' THEN t END) AS reversal
  FROM (SELECT event, (year(event_month) - 1960) * 12 + month(event_month) - 1 AS t
        FROM study_dates WHERE study_id = 'metro_corridor')
) d
LEFT JOIN (
  SELECT zone_id, max(grp) AS grp,
         CASE WHEN count(DISTINCT grp) + max(CASE WHEN grp IS NULL THEN 1 ELSE 0 END) > 1 THEN 1 ELSE 0 END AS ambiguous
  FROM (
    SELECT TRY_CAST(regexp_replace(zone_key, '^\s+|\s+$', '', 'g') AS BIGINT) AS zone_id, grp
    FROM corridor_hits
    WHERE regexp_full_match(regexp_replace(zone_key, '^\s+|\s+$', '', 'g'), '[0-9]+')
  ) v WHERE zone_id IS NOT NULL GROUP BY zone_id
) x ON x.zone_id = l.zone_id
WHERE l.t BETWEEN d.ws AND d.we
