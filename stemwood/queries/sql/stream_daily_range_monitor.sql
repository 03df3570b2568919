SELECT survey_day, estado, count(*) AS n_measurements,
    count(*) - count(volume_m3) AS n_without_volume, count(*) FILTER (NOT in_range) n_out_of_range,
    count(*) FILTER (epoch(received_at) - epoch(measured_at) > 168 * 3600) AS n_late,
    coalesce(sum(volume_m3), 0) AS volume_m3
FROM {{measured_volumes}}
WHERE plot_known AND measured_at IS NOT NULL
GROUP BY survey_day, estado
