SELECT grp, t, avg(value) AS mean_value, avg(ln_value) AS mean_ln, CAST(count(value) AS BIGINT) AS n_zones
FROM panel GROUP BY grp, t
