-- Each series' feed rows in 10-minute windows that start every 5 minutes.
SELECT series_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS row_count, count(*) FILTER (lap_time > 0) AS timed_rows,
       min(lap_time) FILTER (lap_time > 0) AS best_lap_time,
       avg(lap_time / 1e9) FILTER (lap_time > 0) AS mean_lap_s,
       count(*) FILTER (epoch_us(landed_at) - epoch_us(lap_start_date) > 3600e6) AS late_rows
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(lap_start_date)))
              - to_minutes(unnest([0, 5])) AS window_start
    FROM feed_laps
    WHERE lap_start_date IS NOT NULL
)
GROUP BY series_id, window_start
