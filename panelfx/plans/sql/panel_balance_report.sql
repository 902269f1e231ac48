, w AS (SELECT count(DISTINCT t) AS width FROM panel),
per AS (
  SELECT zone_id, grp, count(ln_value) AS n_obs,
         min(CASE WHEN ln_value IS NOT NULL THEN t END) AS first_t, max(CASE WHEN ln_value IS NOT NULL THEN t END) AS last_t
  FROM panel GROUP BY zone_id, grp)
SELECT zone_id, grp, CAST(n_obs AS BIGINT) AS n_obs, first_t, last_t,
       CAST(last_t - first_t + 1 - n_obs AS BIGINT) AS n_gaps, n_obs = (SELECT width FROM w) AS complete
FROM per
