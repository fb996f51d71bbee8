-- Cars with missing laps, a stuck clock or sectors that don't add up.
-- uses: car_laps
SELECT series_id, season, round_number, session_type, driver_number, count(*) AS lap_count,
       coalesce(max(lap_number) FILTER (lap_number >= 1), 0) - count(*) FILTER (lap_number >= 1)
           AS missing_laps,
       count(*) FILTER (session_time <= earlier_clock) AS clock_faults,
       count(*) FILTER (abs(sector1_time::HUGEINT + sector2_time + sector3_time - lap_time)
                        > 1000000) AS sector_mismatches
FROM (
    SELECT *, lag(session_time IGNORE NULLS) OVER (
        PARTITION BY series_id, season, round_number, session_type, driver_number
        ORDER BY lap_number) AS earlier_clock
    FROM car_laps
)
GROUP BY series_id, season, round_number, session_type, driver_number
HAVING missing_laps > 0 OR clock_faults > 0 OR sector_mismatches > 0
