, d AS (
  SELECT max(CASE WHEN event = 'shock' THEN t END) AS shock, max(CASE WHEN event = 'reversal' THEN t END) AS reversal
  FROM (SELECT event, (year(event_month) - 1960) * 12 + month(event_month) - 1 AS t
        FROM study_dates WHERE study_id = 'metro_corridor'))
SELECT zone_id, grp,
       avg(CASE WHEN t < d.shock THEN value END) AS mean_pre,
       avg(CASE WHEN t >= d.shock AND t < d.reversal THEN value END) AS mean_mid,
       avg(CASE WHEN t >= d.reversal THEN value END) AS mean_post
FROM panel, d WHERE value IS NOT NULL GROUP BY zone_id, grp
