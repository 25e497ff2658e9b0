SELECT report_id,
       coalesce((depth_km - avg(depth_km) OVER ())
                / nullif(stddev_samp(depth_km) OVER (), 0), 0) AS z_depth_km,
       coalesce((gap - avg(gap) OVER ())
                / nullif(stddev_samp(gap) OVER (), 0), 0) AS z_gap,
       coalesce((rms - avg(rms) OVER ())
                / nullif(stddev_samp(rms) OVER (), 0), 0) AS z_rms,
       coalesce((nst - avg(nst) OVER ())
                / nullif(stddev_samp(nst) OVER (), 0), 0) AS z_nst,
       coalesce((sig - avg(sig) OVER ())
                / nullif(stddev_samp(sig) OVER (), 0), 0) AS z_sig,
       coalesce((latitude - avg(latitude) OVER ())
                / nullif(stddev_samp(latitude) OVER (), 0), 0) AS z_latitude,
       coalesce((longitude - avg(longitude) OVER ())
                / nullif(stddev_samp(longitude) OVER (), 0), 0) AS z_longitude,
       coalesce((tsunami - avg(tsunami) OVER ())
                / nullif(stddev_samp(tsunami) OVER (), 0), 0) AS z_tsunami
FROM (SELECT * REPLACE (tsunami_flag AS tsunami) FROM model_rows)
