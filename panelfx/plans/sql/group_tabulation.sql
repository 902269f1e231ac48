, z AS (SELECT DISTINCT zone_id, grp, grp_label FROM panel),
c AS (SELECT grp, min(grp_label) AS label, count(*) AS n_zones FROM z GROUP BY grp)
SELECT grp, label, CAST(n_zones AS BIGINT) AS n_zones,
       100.0 * n_zones / sum(n_zones) OVER () AS percent,
       100.0 * sum(n_zones) OVER (ORDER BY grp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(n_zones) OVER () AS cum_percent
FROM c
