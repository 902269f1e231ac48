WITH z AS (SELECT zone_id, state AS known_state FROM zone_values_wide),
f AS (SELECT f.*, z.zone_id IS NOT NULL AS known, z.known_state FROM value_feed f LEFT JOIN z USING (zone_id)),
r AS (
  SELECT zone_id, state, period, value, vintage, received_at,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN value <= 0 THEN 'non_positive'
              WHEN NOT (vintage > period) THEN 'bad_vintage'
              WHEN NOT known THEN 'unknown_zone'
              WHEN state IS DISTINCT FROM known_state THEN 'state_mismatch' END AS reason
  FROM f)
SELECT * FROM r WHERE reason IS NOT NULL
