WITH d AS (
  SELECT max(CASE WHEN event = 'window_start' THEN t END) AS ws, max(CASE WHEN event = 'window_end' THEN t END) AS we
  FROM (SELECT event, (year(event_month) - 1960) * 12 + month(event_month) - 1 AS t
        FROM study_dates WHERE study_id = 'metro_corridor')),
rows_ AS (SELECT row_number() OVER () AS rid, state, COLUMNS('^m_[0-9]{4}_[0-9]{2}$') FROM zone_values_wide),
cells AS (
  SELECT rid, state, (CAST(substr(col, 3, 4) AS INTEGER) - 1960) * 12 + CAST(substr(col, 8, 2) AS INTEGER) - 1 AS t, value
  FROM rows_ UNPIVOT INCLUDE NULLS (value FOR col IN (COLUMNS('^m_[0-9]{4}_[0-9]{2}$')))),
per_row AS (
  SELECT rid, state, count(*) FILTER (WHERE value IS NULL) AS miss, count(*) FILTER (WHERE value <= 0) AS nonpos,
         count(*) AS n
  FROM cells, d WHERE t BETWEEN d.ws AND d.we GROUP BY rid, state)
SELECT state,
       (SELECT make_date(1960 + ws // 12, ws % 12 + 1, 1) FROM d) AS window_start,
       (SELECT make_date(1960 + we // 12, we % 12 + 1, 1) FROM d) AS window_end,
       CAST(max(n) AS BIGINT) AS n_months,
       CAST(count(*) AS BIGINT) AS n_zones,
       CAST(sum(miss) AS BIGINT) AS n_missing,
       CAST(sum(nonpos) AS BIGINT) AS n_nonpos,
       (sum(miss) + sum(nonpos)) / sum(n) AS share_unusable,
       CAST(count(*) FILTER (WHERE miss + nonpos = 0) AS BIGINT) AS zones_complete,
       CAST(count(*) FILTER (WHERE miss + nonpos = n) AS BIGINT) AS zones_empty
FROM per_row GROUP BY state
