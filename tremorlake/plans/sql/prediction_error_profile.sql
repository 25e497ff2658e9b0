SELECT depth_band,
       CASE WHEN actual_mag < 2.5 THEN 'micro' WHEN actual_mag < 4 THEN 'minor'
            WHEN actual_mag < 5 THEN 'light' WHEN actual_mag < 6 THEN 'moderate'
            WHEN actual_mag < 7 THEN 'strong' ELSE 'major' END AS mag_class,
       count(*) AS n, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       max(abs(miss)) AS max_error
FROM newest_scores
WHERE miss IS NOT NULL AND depth_km IS NOT NULL
GROUP BY ALL
