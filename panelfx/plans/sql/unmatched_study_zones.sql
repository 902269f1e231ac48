SELECT w.zone_id, w.postal_code, w.county_name
FROM zone_values_wide w
WHERE w.state = (SELECT min(state) FROM study_areas WHERE study_id = 'metro_corridor')
  AND lower(trim(w.county_name)) IN (SELECT lower(trim(county_name)) FROM study_areas WHERE study_id = 'metro_corridor')
  AND w.zone_id NOT IN (
    SELECT TRY_CAST(regexp_replace(zone_key, '^\s+|\s+$', '', 'g') AS BIGINT)
    FROM corridor_hits
    WHERE regexp_full_match(regexp_replace(zone_key, '^\s+|\s+$', '', 'g'), '[0-9]+')
      AND TRY_CAST(regexp_replace(zone_key, '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL)
