WITH v AS (
  SELECT TRY_CAST(regexp_replace(zone_key, '^\s+|\s+$', '', 'g') AS BIGINT) AS zone_id, grp
  FROM corridor_hits
  WHERE regexp_full_match(regexp_replace(zone_key, '^\s+|\s+$', '', 'g'), '[0-9]+')
), pairs AS (
  SELECT zone_id, grp, count(*) AS n_rows FROM v WHERE zone_id IS NOT NULL GROUP BY zone_id, grp
)
SELECT zone_id, grp, CAST(n_rows AS BIGINT) AS n_rows
FROM pairs
WHERE zone_id IN (SELECT zone_id FROM pairs GROUP BY zone_id HAVING count(*) > 1)
