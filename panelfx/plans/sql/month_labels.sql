WITH d AS (
  SELECT max(CASE WHEN event = 'window_start' THEN t END) AS ws, max(CASE WHEN event = 'window_end' THEN t END) AS we
  FROM (SELECT event, (year(event_month) - 1960) * 12 + month(event_month) - 1 AS t
        FROM study_dates WHERE study_id = 'metro_corridor'))
SELECT CAST(t AS INTEGER) AS t, CAST(date '1960-01-01' + to_months(CAST(t AS INTEGER)) AS DATE) AS month,
       CAST(1960 + t // 12 AS VARCHAR) || 'm' || CAST(t % 12 + 1 AS VARCHAR) AS short,
       strftime(date '1960-01-01' + to_months(CAST(t AS INTEGER)), '%b-%Y') AS long
FROM d, range(d.ws, d.we + 1) r(t)
