WITH histogram AS (
    SELECT net, floor(mag::DECIMAL(20, 10) * 10)::INT / 10 AS x, count(*) AS n
    FROM current_quakes
    GROUP BY ALL
), points AS (
    SELECT *, log10(sum(n) OVER (PARTITION BY net ORDER BY x DESC)) AS y
    FROM histogram
    QUALIFY x >= first(x) OVER (PARTITION BY net ORDER BY n DESC, x)
)
SELECT net, min(x) AS complete_mag, sum(n)::BIGINT AS events, count(*)::INT AS bins,
       CASE WHEN count(*) > 1 THEN avg(y) - avg(x) * covar_pop(x, y) / var_pop(x) END AS a_value,
       CASE WHEN count(*) > 1 THEN -covar_pop(x, y) / var_pop(x) END AS b_value
FROM points
GROUP BY net
