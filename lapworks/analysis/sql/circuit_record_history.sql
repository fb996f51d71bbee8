-- The races that set a series' lap record at a venue.
-- uses: car_laps, completed_schedule, white_space
WITH races AS (
    SELECT series_id, season, round_number,
           upper(replace(trim(event_location, (FROM white_space)), 'ß', 'SS')) AS venue,
           event_ts, driver_number, driver, lap_number, lap_time
    FROM car_laps JOIN completed_schedule USING (series_id, season, round_number)
    WHERE session_type = 'R' AND is_clean
    QUALIFY rank() OVER (PARTITION BY series_id, season, round_number
                         ORDER BY lap_time, driver_number, lap_number) = 1
)
SELECT *, min(lap_time) OVER (
              PARTITION BY series_id, venue ORDER BY event_ts, season, round_number
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - lap_time AS improvement,
       lap_time = min(lap_time) OVER (PARTITION BY series_id, venue) AS is_current
FROM races
WHERE venue <> ''
QUALIFY coalesce(improvement > 0, true)
