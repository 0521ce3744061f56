-- uses: lap_training_set
SELECT count(*) AS row_count, avg(lap_time_seconds) AS mean_seconds,
       stddev_samp(lap_time_seconds) AS stddev_seconds, min(lap_time_seconds) AS min_seconds,
       max(lap_time_seconds) AS max_seconds
FROM lap_training_set
