WITH measured AS (
    SELECT model_tag, count(miss) AS n, sqrt(avg(miss * miss)) AS rmse,
           CASE WHEN count(DISTINCT actual_mag) FILTER (miss IS NOT NULL) > 1
                THEN 1 - sum(miss * miss) / regr_sxx(miss, actual_mag) END AS r2,
           avg(abs(miss)) AS mae
    FROM (SELECT *, actual_mag - predicted_mag AS miss FROM scoring_log)
    GROUP BY model_tag
)
SELECT *, (rmse < 0.65) IS TRUE AS rmse_ok, (r2 > 0.70) IS TRUE AS r2_ok,
       (mae < 0.45) IS TRUE AS mae_ok, rmse_ok AND r2_ok AND mae_ok AS passed
FROM measured
