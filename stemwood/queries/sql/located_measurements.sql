-- The distinct measurements with the place of their plot.
SELECT m.*, p.* EXCLUDE (plot_id), p.plot_id IS NOT NULL AS plot_known,
    make_timestamp(epoch_us(measured_at))::DATE AS survey_day
FROM (SELECT DISTINCT * FROM tree_measurements) AS m LEFT JOIN plots AS p USING (plot_id)
