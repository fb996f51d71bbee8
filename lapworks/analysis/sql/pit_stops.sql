-- Each pit entry paired with the next lap's exit.
-- uses: car_laps
WITH out_laps AS (
    SELECT * REPLACE (lap_number - 1 AS lap_number) FROM car_laps
), stops AS (
    SELECT series_id, season, round_number, session_type, driver_number, lap_number,
           rank() OVER (PARTITION BY series_id, season, round_number, session_type, driver_number
                        ORDER BY lap_number) AS stop_number,
           TRY_CAST(nullif(greatest(out_laps.pit_out_time::HUGEINT - car_laps.pit_in_time, 0), 0)
                    AS BIGINT) AS lane_time,
           car_laps.tyre_compound AS old_compound, out_laps.tyre_compound AS new_compound
    FROM car_laps LEFT JOIN out_laps
        USING (series_id, season, round_number, session_type, driver_number, lap_number)
    WHERE car_laps.pit_in_time IS NOT NULL
)
SELECT *, if(lane_time IS NULL, NULL, rank() OVER (
    PARTITION BY series_id, season, round_number, session_type ORDER BY lane_time)) AS lane_rank
FROM stops
