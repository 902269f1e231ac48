SELECT zone_id,
       CAST(max(grp) AS INTEGER) AS grp,
       CAST(CASE WHEN count(DISTINCT grp) + max(CASE WHEN grp IS NULL THEN 1 ELSE 0 END) > 1 THEN 1 ELSE 0 END AS INTEGER) AS ambiguous,
       CAST(count(DISTINCT grp) + max(CASE WHEN grp IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS n_groups,
       CAST(count(*) AS BIGINT) AS n_rows
FROM (
  SELECT TRY_CAST(regexp_replace(zone_key, '^\s+|\s+$', '', 'g') AS BIGINT) AS zone_id, grp
  FROM corridor_hits
  WHERE regexp_full_match(regexp_replace(zone_key, '^\s+|\s+$', '', 'g'), '[0-9]+')
) v
WHERE zone_id IS NOT NULL
GROUP BY zone_id
